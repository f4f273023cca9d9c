"""Read baskets from a Parquet table or from hand-edited config files.

Each basket config is a JSON object or a YAML document, and a file may contain several:

    basket_id: 1
    tickers: [AAA.XQ, BBB.XQ]
    mapping:
      AAA: Home Equity
      BBB: Long Bond

`basket_id` defaults to 1, so a single basket may omit it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, udf

from pacesetter.sources.tables import read_landed

_BASKET_CONFIG_SCHEMA = "ARRAY<STRUCT<basket_id: STRING, tickers: ARRAY<STRING>, mapping: MAP<STRING, STRING>>>"


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read baskets from a path or glob pattern, inferring the format from the file extension."""
    is_yaml = path.lower().endswith((".yaml", ".yml"))
    if not is_yaml and not path.lower().endswith(".json"):
        return read_landed(spark, path, "baskets")
    files_df = spark.read.text(path, wholetext=True)
    json_text = _yaml_as_json("value") if is_yaml else col("value")
    configs = from_json(json_text, _BASKET_CONFIG_SCHEMA, {"mode": "FAILFAST"})
    baskets = files_df.select(inline(configs)).selectExpr(
        "coalesce(bigint(basket_id), 1) AS basket_id",
        "tickers",
        "CAST(map_entries(mapping) AS ARRAY<STRUCT<symbol: STRING, description: STRING>>) AS mapping",
    )
    duplicate = baskets.groupBy("basket_id").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{path} has several baskets with the id {duplicate.basket_id}"
        )
    return baskets


def _yaml_as_json(col_name: str) -> Column:
    """Convert YAML documents to a JSON array. Scalars stay strings, so a symbol like ON isn't parsed as a boolean."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError("reading baskets from YAML needs PyYAML") from error
    return udf(
        lambda text: json.dumps(list(yaml.load_all(text, yaml.BaseLoader))),
        "string",
        useArrow=True,
    )(col_name)
