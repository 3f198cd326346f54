from txnrisk.operators import features as feat


def test_codes_by_frequency_then_code_point(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "merchant string")
    counts = feat.category_counts(train, ["merchant"])
    codes = {r["value"]: r["code"] for r in counts.collect()}
    assert codes == {"c": 0.0, "a": 1.0, "b": 2.0}
    held = spark.createDataFrame([("a",), ("z",), (None,), ("C",)], "merchant string")
    got = {r["merchant"]: r["merchant_ix"] for r in feat.apply_codes(held, counts, ["merchant"]).collect()}
    assert got == {"a": 1.0, "z": 3.0, None: 3.0, "C": 3.0}


def test_each_column_has_its_own_unknown_code(spark):
    train = spark.createDataFrame([("x", "F"), ("y", "F"), ("z", "M")], "merchant string, gender string")
    codes = feat.fit_codes(train, ["merchant", "gender"])
    held = spark.createDataFrame([("q", "?")], "merchant string, gender string")
    r = feat.apply_codes(held, codes, ["merchant", "gender"]).first()
    assert (r["merchant_ix"], r["gender_ix"]) == (3.0, 2.0)


def test_codes_of_an_empty_table_and_of_a_column_without_values(spark):
    train = spark.createDataFrame([(None, "F")], "merchant string, gender string")
    held = spark.createDataFrame([("x", "F")], "merchant string, gender string")
    for rows, expected in ((train, (0.0, 0.0)), (train.limit(0), (0.0, 0.0))):
        r = feat.apply_codes(held, feat.fit_codes(rows, held.columns), held.columns).first()
        assert (r["merchant_ix"], r["gender_ix"]) == expected
