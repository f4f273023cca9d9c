SELECT ticker, count(*) AS total_rows, count(*) - count(snap_date) AS undated_rows,
       count(snap_date) - count(DISTINCT snap_date) AS surplus_rows,
       count(DISTINCT snap_date) FILTER (closes > 1) AS conflicting_dates,
       count(*) FILTER (close IS NULL OR NOT isfinite(close)) AS missing_close,
       count(*) FILTER (isfinite(close) AND close <= 0) AS nonpositive_close,
       count(*) FILTER (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                        AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)) AS bad_range,
       count(*) FILTER (volume < 0) AS negative_volume
FROM (SELECT *, count(DISTINCT close) FILTER (isfinite(close)) OVER (PARTITION BY ticker, snap_date) AS closes
  FROM prices)
GROUP BY ticker
