"""User-defined functions that rule conditions can call by name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf, udf
from pyspark.sql.types import BooleanType, StringType, StructType
from pyspark.util import PythonEvalType

from loadgate.functions.sqltext import quoted

_SCALAR_UDF_EVAL_TYPES = (
    PythonEvalType.SQL_BATCHED_UDF,
    PythonEvalType.SQL_ARROW_BATCHED_UDF,
)


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF for use in conditions. It runs without a Python worker."""

    parameters: str
    returns: str
    body: str


def safe_udf_name(name: str) -> str:
    """Return the quoted name of a UDF's safe wrapper, which outputs ``value`` and ``raised``."""
    return quoted(f"_tried_{name}")


def register_functions(
    spark: SparkSession, functions: Mapping[str, SqlFunction | Callable]
) -> frozenset[str]:
    """Register UDFs and return the lowercase names of those that also have a safe wrapper."""
    wrapped_names = set()
    for name, function in functions.items():
        if isinstance(function, SqlFunction):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}({function.parameters}) "
                f"RETURNS {function.returns} RETURN {function.body}"
            )
            continue
        spark.udf.register(name, function)
        if safe_udf := _make_safe_udf(function):
            spark.udf.register(f"_tried_{name}", safe_udf)
            wrapped_names.add(name.lower())
    return frozenset(wrapped_names)


def _make_safe_udf(function: Callable) -> Callable | None:
    """Wrap a plain function, scalar UDF or Series-to-Series pandas UDF to flag rows that raise."""
    func = getattr(function, "func", function)
    eval_type = getattr(function, "evalType", _SCALAR_UDF_EVAL_TYPES[0])
    return_schema = StructType().add(
        "value", getattr(function, "returnType", StringType())
    )
    return_schema = return_schema.add("raised", BooleanType())

    def evaluate_row(*values):
        try:
            return func(*values), False
        except (MemoryError, OSError):
            raise
        except Exception:
            return None, True

    def evaluate_batch(*columns):
        try:
            return pd.DataFrame(
                {"value": func(*columns).astype(object), "raised": False}
            )
        except (MemoryError, OSError):
            raise
        except Exception:
            if (midpoint := len(columns[0]) // 2) == 0:
                return pd.DataFrame({"value": [None], "raised": True})
        results = [
            evaluate_batch(
                *(column.iloc[half].reset_index(drop=True) for column in columns)
            )
            for half in (slice(midpoint), slice(midpoint, None))
        ]
        return pd.concat(results, ignore_index=True)

    if eval_type == PythonEvalType.SQL_SCALAR_PANDAS_UDF:
        return pandas_udf(evaluate_batch, return_schema)
    return (
        udf(evaluate_row, return_schema)
        if eval_type in _SCALAR_UDF_EVAL_TYPES
        else None
    )
