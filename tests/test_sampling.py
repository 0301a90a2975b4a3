"""Draw intervals of products."""

from tillwise.operators.sampling import product_intervals


def test_intervals_meet_without_gap_or_overlap(spark):
    rows = [(k, (k % 97 + 1) / 7) for k in range(1, 400)]
    products = spark.createDataFrame(rows, "product_id long, base_price double")
    spans = product_intervals(products, buckets=16).select("segment", "product_id", "lo", "hi").distinct()
    found = sorted(tuple(r) for r in spans.collect())
    assert len(found) == 3 * len(rows)
    for before, after in zip(found, found[1:]):
        if before[0] == after[0]:
            assert before[3] == after[2]
        else:
            assert after[2] == 0
