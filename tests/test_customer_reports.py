from pyspark.sql import functions as F

from tessera.ml.features import FEATURES
from tessera.plans import card_offers, cards, purchase_models
from tessera.plans.file_profile import profile_csv


def test_offers_cover_customers_without_an_answer(spark, tiny):
    got = {r.row_no: r for r in card_offers.card_offer_scores(spark, tiny).collect()}
    features = purchase_models.applicant_features(spark, tiny).collect()
    assert set(got) == {r.row_no for r in features if all(r[f] is not None for f in FEATURES)}
    answers = {r.row_no: r.can_buy_paid for r in spark.read.parquet(f"{tiny}/card_applicants.parquet").collect()}
    best = {r.row_no: (r.card, r.price) for r in cards.best_card_any(spark, tiny).collect()}
    known = {r.row_no: r for r in purchase_models.linear_holdout_predictions(spark, tiny).collect()}
    for k, r in got.items():
        assert r.answer == answers[k] and (r.card, r.price) == best.get(k, (None, None))
        if k in known:
            assert abs(r.prediction - known[k].prediction) < 1e-9 and r.predicted_class == known[k].predicted_class
    assert set(known) < set(got)


def test_profile_of_a_csv_file(spark, tmp_path):
    # made up for the test: numbers, gaps, quotes, line breaks, blanks and a column without values
    (tmp_path / "file.csv").write_text(
        'Size,"Full, name",Note?,Mixed\n10,"a ""b""",,1\n9," x\ny ",,1.5\n9,Z,"",1\n,Z,,\n-3,a,,1\n')
    got = {r.column_name: tuple(r)[1:] for r in profile_csv(spark, str(tmp_path / "file.csv")).collect()}
    assert got == {
        "Size": (1, "bigint", 4, 1, 3, "-3", "10", "9", 2),
        "Full, name": (2, "string", 5, 0, 4, " x\ny ", 'a "b"', "Z", 2),
        "Note?": (3, "string", 0, 5, 0, None, None, None, 0),
        "Mixed": (4, "string", 4, 1, 2, "1", "1.5", "1", 3)}


def test_profile_of_a_file_without_rows(spark, tmp_path):
    (tmp_path / "file.csv").write_text("a,b\n")
    got = profile_csv(spark, str(tmp_path / "file.csv")).orderBy("position")
    assert [r.column_name for r in got.collect()] == ["a", "b"]
    assert got.agg(F.sum("filled"), F.sum("missing")).first()[:] == (0, 0)
