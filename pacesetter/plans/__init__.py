"""End-to-end jobs that orchestrate operators and write their results to a `Store`.

Every job is idempotent: it can be interrupted at any point and rerun without losing or duplicating rows or reports.
"""
