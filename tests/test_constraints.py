from sanitas.operators.constraints import duplicate_keys, key_violations, null_counts, reference_violations


def test_single_checks_on_made_up_rows(spark):
    # Made-up rows: key 1 twice, a null key, a null name, and a child pointing at a missing parent.
    parent = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "id bigint, name string")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 3)], "cid bigint, pid bigint")
    assert {r.column: r.n_violations for r in null_counts(parent, ["id", "name"]).collect()} == {"id": 1, "name": 1}
    assert key_violations(parent, ["id"]).first().n_violations == 3
    assert {(r.id, r.n_rows) for r in duplicate_keys(parent, ["id"]).collect()} == {(None, 1), (1, 2)}
    assert reference_violations(child, ["pid"], parent, ["id"]).first().n_violations == 2


def test_composite_reference(spark):
    options = spark.createDataFrame([(12, 31), (12, 32)], "questionId bigint, optionId bigint")
    answers = spark.createDataFrame([(12, 32), (13, 31), (14, None)], "questionId bigint, optionId bigint")
    cols = ["questionId", "optionId"]
    assert reference_violations(answers, cols, options, cols).first().n_violations == 1
