"""Sequence parsing, reshaping, datasets and oversampling against DuckDB, plus
worked examples and laws on small rows built here."""

from __future__ import annotations

import json
import math

import pytest
from jobscope.operators import sequences as S
from jobscope.plans import sequences as P
from tests.conftest import assert_same

CASES = [
    (P.read_sequences, P.READ_SEQUENCES_SQL),
    (P.read_sequence_lines, P.READ_SEQUENCE_LINES_SQL),
    (P.take_first_features, P.TAKE_FIRST_FEATURES_SQL),
    (P.standardize_sequences, P.STANDARDIZE_SEQUENCES_SQL),
    (P.length_histogram, P.LENGTH_HISTOGRAM_SQL),
    (P.rank_by_length, P.RANK_BY_LENGTH_SQL),
    (P.sequence_centroids, P.SEQUENCE_CENTROIDS_SQL),
    (P.moving_average, P.MOVING_AVERAGE_SQL),
    (P.accumulate_deltas, P.ACCUMULATE_DELTAS_SQL),
    (P.blend_points, P.BLEND_POINTS_SQL),
    (P.bucket_profile, P.BUCKET_PROFILE_SQL),
    (P.shuffle_and_cap, P.SHUFFLE_AND_CAP_SQL),
    (P.stratified_split, P.STRATIFIED_SPLIT_SQL),
    (P.head_tail_split, P.HEAD_TAIL_SPLIT_SQL),
    (P.class_counts, P.CLASS_COUNTS_SQL),
    (P.sample_lengths, P.SAMPLE_LENGTHS_SQL),
    (P.warp_time, P.WARP_TIME_SQL),
    (P.jitter_relative, P.JITTER_RELATIVE_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def _raw(spark, rows):
    return spark.createDataFrame(rows, "row_no bigint, label int, timeseries string")


def _matrix(n_steps, width=18, base=1.0):
    return [[base + i + j / 10 for j in range(width)] for i in range(n_steps)]


def test_parse_refuses_bad_text(spark):
    good = json.dumps(_matrix(3))
    rows = [(1, 0, good), (2, 1, "[]"), (3, 0, good[:-5]), (4, 0, good.replace("1.0", "NaN", 1)),
            (5, None, good), (6, 0, json.dumps(_matrix(2) + [[1.0] * 19])),
            (7, 0, json.dumps(_matrix(2, width=5))), (8, 0, good.replace("1.0", "null", 1)),
            (9, 0, good + " x"), (10, 0, good)]
    seqs, bad = S.read_sequences(_raw(spark, rows), 18)
    got = {r.row_no: (r.steps, r.width) for r in seqs.collect()}
    assert got == {1: (3, 18), 2: (0, None), 10: (3, 18)}
    reasons = {r.row_no: r.reason for r in bad.collect()}
    assert reasons == {3: "unparsable", 4: "unparsable", 5: "no label", 6: "ragged",
                       7: "too narrow", 8: "unparsable", 9: "unparsable"}


def test_sequence_lines(spark):
    lines = [(1, "timeseries"), (2, "(0, [[1, 2], [3, 4]])"), (3, "  (1, [])  "),
             (4, "(x, [[1]])"), (5, "(1, [[1, NaN]])"), (6, "(1 [[1]])"), (7, "")]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = {r.line_no: (r.label, r.steps, r.points) for r in S.read_sequence_lines(df).collect()}
    assert got == {2: (0, 2, [[1.0, 2.0], [3.0, 4.0]]), 3: (1, 0, [])}


def _seqs(spark, mats, label=1):
    rows = [(i + 1, label, len(m), len(m[0]) if m else None, m) for i, m in enumerate(mats)]
    return spark.createDataFrame(rows, "row_no bigint, label int, steps int, width int, "
                                       "points array<array<double>>")


def test_standardize_examples(spark):
    seqs = _seqs(spark, [[[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]]])
    got = {(r.step, r.feature): r.z for r in S.standardize_sequences(seqs).collect()}
    s = math.sqrt(1.5)
    assert got[(0, 0)] == pytest.approx(-s) and got[(1, 0)] == pytest.approx(0.0)
    assert got[(2, 0)] == pytest.approx(s)
    assert [got[(t, 1)] for t in range(3)] == [0.0, 0.0, 0.0]


def test_moving_average_and_accumulate_examples(spark):
    seqs = _seqs(spark, [[[1.0], [2.0], [3.0], [4.0], [100.0]], [[1.0], [2.0], [3.0]]])
    ma = sorted((r.row_no, r.step, r.value) for r in S.moving_average(seqs, 3).collect())
    assert ma == [(1, 0, 2.0), (1, 1, 3.0)]
    drift = _seqs(spark, [[[1.0], [1.00004], [1.00008], [1.00012]]])
    acc = S.accumulate_deltas(S.explode_points(drift, ["row_no"]), ["row_no"]).collect()
    assert sorted((r.step, r.value) for r in acc) == [(0, 1.0), (1, 1.0), (2, 1.0), (3, 1.0)]


def test_blend_and_centroid(spark):
    seqs = _seqs(spark, [[[0.0, 2.0], [2.0, 4.0], [4.0, 8.0]]])
    got = sorted((r.step, r.point) for r in S.blend_points(seqs, 0.5).collect())
    assert got == [(0, [1.0, 3.0]), (1, [3.0, 6.0])]
    cen = sorted((r.axis, r.centroid) for r in S.centroids(seqs).collect())
    assert cen == [(0, 2.0), (1, pytest.approx(14 / 3))]


def test_mix_keeps_every_series_with_its_origin_and_split(spark, sf001):
    rows = P.mix_datasets(spark, sf001).collect()
    assert len({r.series_key for r in rows}) == len(rows)
    real = {(f"R{r.row_no}", r.label, r.split) for r in P.stratified_split(spark, sf001).collect()}
    assert {(r.series_key, r.label, r.split) for r in rows if r.origin == "real"} == real
    synthetic = {r.synthetic_id: r.steps for r in P.synthetic_anomalies(spark, sf001).collect()}
    mixed = {int(r.series_key[1:]): r for r in rows if r.origin == "synthetic"}
    assert synthetic and {i: r.steps for i, r in mixed.items()} == synthetic
    assert all((r.split == "train") == (i <= len(synthetic) * 4 // 5) for i, r in mixed.items())


def test_sequences_csv_round_trip(spark, tmp_path):
    from jobscope.sources.tables import read_sequences_csv, write_sequences_csv
    seqs = _seqs(spark, [[[1.5, -2.0] * 9, [3.0, 4.25] * 9], [[0.0] * 18]], label=1)
    path = str(tmp_path / "seqs")
    write_sequences_csv(seqs, path)
    raw = read_sequences_csv(spark, path)
    back, bad = S.read_sequences(raw, 18)
    assert bad.count() == 0
    got = sorted((r.label, r.points) for r in back.collect())
    want = sorted((r.label, r.points) for r in seqs.collect())
    assert got == want


def test_oversample_profile_counts_both_origins(spark, sf01):
    got = {(r.label, r.bucket): r for r in P.oversample_profile(spark, sf01).collect()}
    real = P.anomalous_donors(spark, sf01).collect()
    synth = [r for r in P.synthetic_anomalies(spark, sf01).collect() if r.steps > 0]
    want = {}
    for origin, rows in (("real", real), ("synthetic", synth)):
        for r in rows:
            key = (r.label, r.steps // P.WINDOW_SIZE)
            w = want.setdefault(key, {"real": 0, "synthetic": 0, "lo": [], "hi": [], "longest": 0})
            w[origin] += 1
            w["lo"].append(min(s[0] for s in r.points))
            w["hi"].append(max(s[0] for s in r.points))
            w["longest"] = max(w["longest"], r.steps)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g.real_series, g.synthetic_series, g.longest) == (w["real"], w["synthetic"], w["longest"])
        assert g.min_axis == pytest.approx(min(w["lo"])) and g.max_axis == pytest.approx(max(w["hi"]))


def test_imported_lines_keep_one_row_per_series(spark):
    row = "[" + ", ".join(["1"] * 18) + "]"
    lines = ["label|timeseries", f"1|[{row}]", f"1|[ {row} ]", f"0|[{row}]", f" 1 |[{row.replace('1', '1.0')}]", "no separator",
             f"|[{row}]", f"x|[{row}]", "1|[[1, 2]]", "1|[[1 2]]", f"1|[{row}]", "1|a|b", ""]
    series, rejected = S.import_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    got = series.collect()
    assert sorted((r.label, r.copies, r.steps) for r in got) == [(0, 1, 1), (1, 1, 1), (1, 3, 1)]
    assert len({r.series_key for r in got}) == 2
    reasons = {r.value: r.reason for r in rejected.collect()}
    assert len(reasons) == 7 and reasons[""] == reasons["no separator"] == "no separator" and reasons["1|[[1, 2]]"] == "too narrow"
    assert sum(r.copies for r in got) + rejected.count() + 1 == len(lines)
