"""Read the store configuration from a Parquet table or a hand-edited YAML or JSON document.

Example document (a keyword's volume is optional)::

    stores:
      - domain: "sc-domain:shop.example"
        country: "fra"
        keywords:
          - keyword: "garden hose"
            volume: 880
"""

import json
from collections.abc import Iterator

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ranktide.errors import InvalidInputError
from ranktide.schemas import STORE_CONFIGS_SCHEMA, TEXT_TYPE, build_schema, without
from ranktide.sources import files
from ranktide.sources.tables import require_schema
from ranktide.workspace import materialize

_CONFIG_SCHEMA = build_schema(
    stores=ArrayType(without(STORE_CONFIGS_SCHEMA, "store_id")), unparsed=TEXT_TYPE
)


def read_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the config as one row per store: ``store_id, domain, country, keywords``.

    Fails fast if the config is missing or unreadable, so a job stops before writing any output.
    """
    files.require_path(spark, path, "config")
    extension = path.rpartition(".")[2].lower()
    if extension in ("yaml", "yml"):
        return _parse_stores(_yaml_to_json(spark.read.text(path, wholetext=True)), path)
    if extension == "json":
        document = spark.read.text(path, wholetext=True)
        return _parse_stores(
            document.withColumn("fault", F.lit(None).cast(TEXT_TYPE)), path
        )
    try:
        return require_schema(spark.read.parquet(path), STORE_CONFIGS_SCHEMA)
    except (PySparkException, Py4JJavaError) as error:
        raise InvalidInputError(
            f"cannot read config {path}: not a Parquet table"
        ) from error


def _parse_stores(document: DataFrame, path: str) -> DataFrame:
    """Validate a JSON document against the config schema and assign sequential store IDs."""
    content = F.from_json(
        "value", _CONFIG_SCHEMA, {"columnNameOfCorruptRecord": "unparsed"}
    )
    parsed = materialize(document.select("fault", content.alias("content")))
    schema_error = F.when(
        F.col("content.unparsed").isNotNull(), "not a list of stores and keywords"
    )
    error_message = parsed.agg(F.min(F.coalesce("fault", schema_error))).first()[0]
    if error_message is not None:
        raise InvalidInputError(f"cannot read config {path}: {error_message}")
    stores = parsed.select(F.posexplode("content.stores").alias("index", "store"))
    return stores.select((F.col("index") + 1).cast("long").alias("store_id"), "store.*")


def _yaml_to_json(document: DataFrame) -> DataFrame:
    """Convert YAML to JSON, recording errors in ``fault``. Requires PyYAML on the executors."""

    def convert_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import yaml

        class ConfigLoader(yaml.SafeLoader):
            """Loads keywords such as ``no`` or ``007`` as strings; only ``volume`` is numeric."""

            def construct_mapping(self, node, deep=False):
                mapping = super().construct_mapping(node, deep)
                if isinstance(mapping.get("volume"), str):
                    mapping["volume"] = int(mapping["volume"])
                return mapping

        for tag in ("bool", "int", "float", "timestamp"):
            ConfigLoader.add_constructor(
                f"tag:yaml.org,2002:{tag}", ConfigLoader.construct_scalar
            )

        def convert_document(text: str) -> tuple[str | None, str | None]:
            try:
                return json.dumps(yaml.load(text, ConfigLoader) or {}), None
            except (yaml.YAMLError, TypeError, ValueError) as error:
                return None, str(error)

        for batch in batches:
            yield pd.DataFrame(
                map(convert_document, batch["value"]), columns=["value", "fault"]
            )

    return document.mapInPandas(
        convert_batches, build_schema(value=TEXT_TYPE, fault=TEXT_TYPE)
    )
