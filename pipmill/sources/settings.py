"""Read experiment settings from a Parquet table or a hand-written INI file.

An INI file describes one job kind and has a section per strategy::

    [Breakout]
    testmodel = '0'
    Terms = ['H1']
    Symbols = ['USDJPY', 'EURUSD']
    Time_STR = "2021.01.04"
    Time_END = "2023.12.29"
    TestPeriod_month = 3
"""

import ast
import configparser
import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.folders import Folder
from pipmill.sources.files import is_packed
from pipmill.sources.tables import SCHEMAS, read_with_schema

# Maps each column name to its INI key.
_INI_KEYS = {
    "test_model": "testmodel",
    "timeframes": "Terms",
    "symbols": "Symbols",
    "date_from": "Time_STR",
    "date_to": "Time_END",
    "period_months": "TestPeriod_month",
}


def read_experiments(spark: SparkSession, location: str, job_kind: str) -> DataFrame:
    """Read the experiments for one job kind. Missing or unparseable settings are null."""
    if is_packed(location):
        return read_with_schema(spark, location, "experiments").filter(
            F.col("job_kind") == job_kind
        )
    folder, name = posixpath.split(location)
    config = configparser.ConfigParser(interpolation=None)
    config.read_string(
        Folder(spark, folder or ".").read_text(name).removeprefix("\ufeff")
    )
    records = [
        {"experiment_id": index, "job_kind": job_kind, "strategy": strategy}
        | {
            column: _parse_literal(config[strategy].get(key, ""))
            for column, key in _INI_KEYS.items()
        }
        for index, strategy in enumerate(config.sections())
    ]
    json_rows = spark.createDataFrame(
        [(json.dumps(record),) for record in records], "text string"
    )
    parsed = F.from_json("text", SCHEMAS["experiments"], {"dateFormat": "yyyy.M.d"})
    return json_rows.select(parsed.alias("experiment")).select("experiment.*")


def _parse_literal(text: str) -> object:
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return None
    return value if isinstance(value, str | int | list | tuple) else None
