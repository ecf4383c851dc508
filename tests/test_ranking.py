"""Distributed ranking helpers on a skewed group spread over many ranges or bins."""

import random
from boxdata.operators.ranking import range_rank, running_counts
from boxdata.session import partitions_for


def test_range_rank_over_many_ranges(spark):
    # Urls and groups made up for the test; one group holds most rows.
    rnd = random.Random(7)
    rows = [("hot", f"u{rnd.randrange(10**6):07d}") for _ in range(3000)]
    rows += [(f"g{i}", f"u{rnd.randrange(100):03d}") for i in range(20) for _ in range(5)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "g string, url string")
    got = {(r.g, r.url): r.rank for r in range_rank(df, ["g"], "url", n_ranges=16).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, u in enumerate(sorted(u for gg, u in rows if gg == g), 1):
            want[(g, u)] = i
    assert got == want


def test_running_counts_across_ranges(spark):
    rnd = random.Random(5)
    # Most scores tie, so ranges must split equal scores by path and det_id.
    rows = [("r", 1, f"p{rnd.randrange(50)}", i, rnd.choice([0.5, 0.5, 0.5, 0.25, rnd.random()]),
             rnd.randrange(2)) for i in range(2000)] + [("s", 2, "q", 0, 0.9, 1)]
    df = spark.createDataFrame(rows, "run string, label_id int, path string, det_id int, score double, tp int")
    got = {(r.run, r.path, r.det_id): (r.pos, r.cum_tp) for r in
           running_counts(df, ["run", "label_id"], ["path", "det_id"], ["tp"], n_ranges=8).collect()}
    assert len(got) == len(rows)
    for run in ("r", "s"):
        order = sorted((r for r in rows if r[0] == run), key=lambda r: (-r[4], r[2], r[3]))
        c = 0
        for i, r in enumerate(order, 1):
            c += r[5]
            assert got[(run, r[2], r[3])] == (i, c)


def test_previous_non_null_over_many_ranges(spark):
    from boxdata.operators.ranking import previous_non_null
    rnd = random.Random(11)
    # Rows made up for the test: one hot group, values often null.
    rows = [("hot", i, rnd.choice([None, None, "a", "b", "c"])) for i in range(3000)]
    rows += [("cold", i, rnd.choice([None, "x"])) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, o long, v string")
    got = {(r.g, r.o): r.prev for r in previous_non_null(df, ["g"], ["o"], "v", "prev", n_ranges=16).collect()}
    last = {}
    for g, o, v in sorted(rows):
        assert got[(g, o)] == last.get(g)
        if v is not None:
            last[g] = v


def test_running_counts_compute_their_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(500).selectExpr("'a' as g", "id", "double(id % 7) as score", "int(id % 2) as hit")
    got = running_counts(rows.mapInArrow(counted, rows.schema), ["g"], ["id"], ["hit"])
    assert got.agg({"pos": "max", "cum_hit": "max"}).head().asDict() == {"max(pos)": 500, "max(cum_hit)": 250}
    assert seen.value == 500


def test_partitions_grow_with_the_table(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(spark.range(10), 10) == least
    assert partitions_for(spark.range(10 * least + 1), 10) == least + 1
