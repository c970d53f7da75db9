"""quotelake: market-data ingest, cleaning, company matching and price analytics on Spark.

The library turns two raw stock-price feeds (intraday quote snapshots and daily exchange
listings) into a small warehouse (markets, companies, intraday ticks, daily bars) and answers
chart and table questions over it: price series, candlesticks, Bollinger bands, correlation
matrices and daily summaries.

Every public function takes and returns Spark DataFrames (or takes paths for reads and writes),
so the work is planned by Catalyst and runs on executors.

Subpackages:

- ``functions``: column expressions (number parsing, timestamps from file names, symbol cuts).
- ``sources``: declared-schema table readers, raw landing-file readers, the market seed.
- ``operators``: cleaning filters, identity matching, joins, windows and aggregations.
- ``plans``: the composed pipelines (clean feeds, build dimensions and facts, chart views,
  warehouse loads).
- ``streaming``: continuous tick ingest with Structured Streaming.
"""

__version__ = "0.1.0"
