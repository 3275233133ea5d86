"""Shared test helpers."""

import uuid

from loadgate.sources.tables import local_table


def evaluate(spark, values, *expressions):
    """Evaluate SQL expressions for each input string, which is exposed as the ``cell`` column."""
    df = local_table(spark, enumerate(values), "place INT, cell STRING").repartition(2)
    rows = sorted(
        df.selectExpr("place", *expressions).collect(), key=lambda row: row[0]
    )
    return [row[1:] if len(expressions) > 1 else row[1] for row in rows]


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = df.selectExpr(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def count_spark_jobs(spark, action):
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
