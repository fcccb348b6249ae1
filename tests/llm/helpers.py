"""Helpers for building small test corpora. All words are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id long, text string"
PYTHON_NODES = ("Python", "Pandas", "Arrow")


def table(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from tuples via Arrow, so reading it does not require a Python worker."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(columns, schema=arrow_schema)
    ).coalesce(partitions)


def words(num_words, seed, vocab_size=3000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_text(num_words, seed, vocab_size=3000):
    """Generate random text in eight-word sentences."""
    tokens = words(num_words, seed, vocab_size)
    return " ".join(
        " ".join(tokens[start : start + 8]) + "." for start in range(0, num_words, 8)
    )


def with_conflicting_columns(df, *names):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*names, "with.dot"))
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def capture_executed_plans(spark, action):
    """Call ``action`` and return the physical plans of all queries it executes."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def list_executions():
        bus.waitUntilEmpty()
        executions = store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in list_executions()[-1:]), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


def assert_no_python_udfs(spark, action):
    plans = capture_executed_plans(spark, action)
    assert plans and not any(
        node in plan.partition("\n\n")[0] for plan in plans for node in PYTHON_NODES
    )
