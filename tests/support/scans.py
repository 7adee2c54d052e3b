"""Helper for counting the rows that Spark scans from Parquet files."""

from collections.abc import Callable


def count_scanned_rows(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the total output row count of its Parquet scans."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    counts = {}
    action()
    for execution_id in range(start_execution_id, run_marker_query()):
        values = {
            pair._1(): pair._2()
            for pair in as_java(store.executionMetrics(execution_id).toList())
        }
        for node in as_java(store.planGraph(execution_id).allNodes()):
            for metric in (
                as_java(node.metrics())
                if node.name().startswith("Scan parquet")
                else ()
            ):
                if metric.name() == "number of output rows":
                    counts[metric.accumulatorId()] = values.get(
                        metric.accumulatorId(), "0"
                    )
    return sum(int(count.replace(",", "")) for count in counts.values())
