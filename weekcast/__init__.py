"""weekcast: weekly item-demand analytics on Apache Spark.

The package turns raw sale lines into a dense item x week panel, derives
calendar, lag, rolling, outlier, holiday and item-cluster features with
DataFrame and window operations, trains global and per-cluster models with
Spark ML, forecasts weeks ahead per item, and compares predictors per item
and overall.  Every operator is a ``DataFrame -> DataFrame`` function.

Sub-packages:

* ``sources``   -- declared-schema readers and table sinks
* ``functions`` -- column expressions (calendar, ratios, ordered arg-min)
* ``operators`` -- reusable DataFrame transformations
* ``models``    -- clustering, training, scoring and forecasting
* ``plans``     -- the runnable jobs, each a function of (spark, data_dir)
* ``streaming`` -- incremental weekly totals with Structured Streaming
"""

__version__ = "0.1.0"
