"""Approximate percentiles within their rank tolerance; the converted-price fact's keys and decimals."""

from folders import data_root

from conflux.plans import standings


def test_latency_percentiles_within_rank_tolerance(spark):
    root = data_root()
    got = {r.source: r for r in standings.latency_percentiles(spark, root).collect()}
    lat = spark.read.parquet(f"{root}/api_replies.parquet").where("latency_ms IS NOT NULL").select("source", "latency_ms").collect()
    by_source = {}
    for r in lat:
        by_source.setdefault(r.source, []).append(r.latency_ms)
    assert set(got) == set(by_source)
    for source, values in by_source.items():
        n = len(values)
        assert got[source].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[source][name]
            at_or_below = sum(x <= v for x in values) / n
            below = sum(x < v for x in values) / n
            assert at_or_below >= q - 0.01 and below <= q + 0.01, (source, name)
