"""Table catalog: the target layers, and the lookup tables that rules can reference.

A catalog is a JSON file. Each entry has a ``name`` and an optional ``schema`` and ``path``. The
path is relative to the register and defaults to ``<name>.parquet``, or ``<schema>.<name>.parquet``
outside the public schema. Other layer keys map to ``Layer`` fields, with type names as formats::

    {"layers": [{"schema": "demo", "name": "posts", "primary_key": "id", "geometry_kind": "POINT",
                 "geometry_column": "spot", "srid": 4171, "formats": {"opens_at": "time"}}],
     "lookups": [{"schema": "demo", "name": "zones"}]}
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from loadgate.config import DEFAULT_SCHEMA, Layer, table_key
from loadgate.functions.formats import FORMATS
from loadgate.sources.filesystem import FileSystem


@dataclass(frozen=True)
class Catalog:
    """Target layers, lookup table keys, and non-default ``paths`` by table key.

    List a layer before any layer whose rules reference it, so that all resolve in a single pass.
    """

    layers: Sequence[Layer]
    lookups: Sequence[str] = ()
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        keys = [
            key.lower()
            for key in (*(layer.key for layer in self.layers), *self.lookups)
        ]
        if duplicates := sorted({key for key in keys if keys.count(key) > 1}):
            raise ValueError(
                f"The catalog lists {', '.join(duplicates)} more than once."
            )


def read_catalog(spark: SparkSession, path: str) -> Catalog:
    def get_key(entry: dict) -> str:
        return table_key(entry.get("schema", DEFAULT_SCHEMA), entry["name"])

    def build_layer(entry: dict) -> Layer:
        formats = {
            name: FORMATS[type_name]
            for name, type_name in entry.get("formats", {}).items()
        }
        return Layer(**entry | {"formats": formats})

    raw_catalog = json.loads(FileSystem(spark, path).read_text(path))
    layers = raw_catalog["layers"]
    lookups = raw_catalog.get("lookups", [])
    paths = {
        get_key(entry): entry.pop("path")
        for entry in layers + lookups
        if "path" in entry
    }
    return Catalog([*map(build_layer, layers)], [*map(get_key, lookups)], paths)
