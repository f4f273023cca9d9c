"""DataFrame transformations, each of which processes all tickers, baskets and months at once.

None reads from or writes to a store. Most are lazy, but those that reuse an intermediate result materialize it in
scratch space.
"""
