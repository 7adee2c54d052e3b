import random
import statistics

from plumbledger.operators.frames import summary_table
from plumbledger.operators.medians import group_medians


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(2)
    sizes = [1, 2, 3, 4, 999, 1000, 1001, 1002, 2500, 30_000, 60_001]
    groups = {
        str(size): [rng.expovariate(0.01) - 20 for _ in range(size)] for size in sizes
    }
    groups["two plateaus"] = [1.0] * 3000 + [2.0] * 3000
    groups["constant"] = [7.0] * 3000
    groups[None] = [float(value) for value in range(4000)]
    rows = [(key, value, None) for key, values in groups.items() for value in values]
    rows += [("60001", None, 5.0), ("60001", None, 8.0), ("no values", None, None)]
    df = summary_table(
        spark, rows, "site string, hours double, crew double"
    ).repartition(7)

    actual = {
        row.site: row
        for row in group_medians(df, ["site"], ["hours", "crew"]).collect()
    }

    assert tuple(actual.pop("no values")) == ("no values", None, None, 0, 0)
    assert {
        key: (row.median_hours, row.count_hours) for key, row in actual.items()
    } == {
        key: (statistics.median(values), len(values)) for key, values in groups.items()
    }
    assert actual["60001"].median_crew == 6.5 and actual["30000"].median_crew is None
