from incident_grid.operators.joins import bbox_join, covering_buckets


def test_covering_buckets_closed_boxes(spark):
    df = spark.createDataFrame([(0.0, 0.0, 10.0, 5.0), (10.0, 10.0, 10.0, 10.0)],
                               "xmin double, ymin double, xmax double, ymax double")
    got = sorted((r["_bx"], r["_by"]) for r in covering_buckets(df, 10.0).collect())
    assert got == [(0, 0), (1, 0), (1, 1)]


def test_bbox_join_emits_each_pair_once(spark):
    # Boxes spanning several buckets must still pair exactly once; the hot bucket holds many points.
    left = spark.createDataFrame([(i, float(i % 7), float(i % 5), float(i % 7) + 25.0, float(i % 5) + 15.0)
                                  for i in range(40)], "l_id int, l_xmin double, l_ymin double, l_xmax double, l_ymax double")
    right = spark.createDataFrame([(j, float(j), float(j), float(j) + 3.0, float(j) + 3.0) for j in range(30)],
                                  "r_id int, r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    got = sorted((r["l_id"], r["r_id"]) for r in bbox_join(left, right, 4.0).collect())
    want = sorted((a["l_id"], b["r_id"]) for a in left.collect() for b in right.collect()
                  if a["l_xmin"] <= b["r_xmax"] and b["r_xmin"] <= a["l_xmax"]
                  and a["l_ymin"] <= b["r_ymax"] and b["r_ymin"] <= a["l_ymax"])
    assert got == want and len(set(got)) == len(got)
