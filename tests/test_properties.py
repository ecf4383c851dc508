"""Property tests: packing round trips and exact splits."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from boxdata.operators import manifest

# Label text made up for the test: commas, quotes, accents and CJK, but no ';'.
labels = st.text(alphabet=st.sampled_from(list("ab ,\"'éü東京_-")), min_size=1, max_size=6)
coords = st.floats(min_value=-2, max_value=2, allow_nan=False, width=64)
box = st.tuples(labels, st.integers(1, 40), coords, coords, coords, coords)
rows = st.lists(st.lists(box, max_size=5), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_unpack_inverts_pack(spark, files):
    data = [(1, f"p{i}", [dict(label=b[0], label_id=b[1], xmin=b[2], ymin=b[3], xmax=b[4], ymax=b[5],
                               n_points=3) for b in boxes]) for i, boxes in enumerate(files)]
    schema = ("version_id long, url string, boxes array<struct<label:string,label_id:int,xmin:double,"
              "ymin:double,xmax:double,ymax:double,n_points:int>>")
    df = spark.createDataFrame(data, schema)
    packed = manifest.pack(df).withColumnRenamed("url", "path")
    back = {r.path: r for r in manifest.unpack(packed).collect()}
    for _vid, path, boxes in data:
        r = back[path]
        assert r.aligned
        assert r.labels == [b["label"] for b in boxes]
        assert r.label_ids == [b["label_id"] for b in boxes]
        assert r.xmins == [b["xmin"] for b in boxes] and r.ymaxs == [b["ymax"] for b in boxes]
