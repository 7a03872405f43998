"""Test that the models beat their baselines on held-out books, are deterministic and handle edge-case inputs."""

import math
import random
from collections import Counter
from statistics import mean, median

import pytest

from shelfsight.learning import bestsellers, book_classes, gap_themes, list_prices
from shelfsight.learning.evaluation import METRICS_TABLE
from shelfsight.operators.subjects import UDC_CLASSES
from shelfsight.plans import learned
from shelfsight.plans.trial import create_sandbox
from shelfsight.schemas import CATEGORIES, HOLDINGS, OBSERVATIONS, RULE_TERMS
from tests.support import (
    book_id,
    run_sql_definition,
    read_rows,
    collect_rows,
    values,
    write_tables,
)


@pytest.fixture
def sample(spark, folders):
    return create_sandbox(spark, folders["sample"])[1]


def split_train_test(rows):
    return [[row for row in rows if row["split"] == name] for name in ("train", "test")]


def read_quality_report(warehouse, model):
    return collect_rows(warehouse.releases(model).current().read(METRICS_TABLE))[0]


def test_classifier_beats_majority_class_baseline(spark, sample):
    train, test = split_train_test(
        collect_rows(book_classes.train_subject_classifier(sample))
    )
    majority_class = Counter(values(train, "label_code")).most_common(1)[0][0]
    accuracy = mean(row["predicted_code"] == row["label_code"] for row in test)
    baseline = mean(row["label_code"] == majority_class for row in test)
    assert accuracy >= baseline + 0.3
    expected = {
        "test_books": len(test),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert read_quality_report(sample, book_classes.SUBJECT_MODEL) == pytest.approx(
        expected
    )

    unseen_df = spark.createDataFrame(
        [("History", "biography geography"), ("qqqq", "")],
        "title string, overview string",
    )
    release = sample.releases(book_classes.SUBJECT_MODEL).current()
    history_code, out_of_vocab_code = values(
        book_classes.predict_classes(release, unseen_df), "predicted_code"
    )
    assert history_code == "9"
    assert out_of_vocab_code in UDC_CLASSES


def test_price_model_beats_median_baseline(sample):
    train, test = split_train_test(collect_rows(list_prices.train_price_model(sample)))
    median_price = median(values(train, "known_price_vnd"))
    error = median(
        abs(row["predicted_price_vnd"] - row["known_price_vnd"]) for row in test
    )
    baseline = median(abs(median_price - row["known_price_vnd"]) for row in test)
    assert error <= 0.7 * baseline
    expected = {
        "test_books": len(test),
        "median_error_vnd": error,
        "baseline_error_vnd": baseline,
    }
    assert read_quality_report(sample, list_prices.PRICE_MODEL) == pytest.approx(
        expected, rel=0.03
    )


def test_bestsellers_outscore_other_books(sample):
    def pairwise_auc(rows):
        positives, negatives = (
            [row["score"] for row in rows if row["is_bestseller"] == flag]
            for flag in (True, False)
        )
        return mean(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )

    train, test = split_train_test(
        collect_rows(bestsellers.train_bestseller_model(sample))
    )
    assert min(pairwise_auc(train + test), pairwise_auc(test)) >= 0.7
    reported_auc = read_quality_report(sample, bestsellers.BESTSELLER_MODEL)[
        "area_under_roc"
    ]
    assert reported_auc == pytest.approx(pairwise_auc(test), abs=0.005)


def test_theme_purity_beats_single_cluster_baseline(sample):
    rows = collect_rows(
        gap_themes.train_gap_themes(sample, sample.history.read(RULE_TERMS))
    )
    labelled = [row for row in rows if row["label_code"]]
    theme_sizes = Counter(values(rows, "theme"))

    def count_majority_label(books):
        return max(Counter(values(books, "label_code")).values(), default=0)

    majority_total = sum(
        count_majority_label([row for row in labelled if row["theme"] == theme])
        for theme in theme_sizes
    )
    assert len(theme_sizes) >= 10
    assert majority_total - count_majority_label(labelled) >= 0.15 * len(labelled)
    themes = collect_rows(
        sample.releases(gap_themes.THEME_MODEL).current().read(gap_themes.THEMES)
    )
    assert dict(values(themes, "theme", "book_count")) == theme_sizes
    assert all(
        words and "the" not in words for words in values(themes, "typical_words")
    )


def test_books_with_rare_terms_form_separate_themes(spark, tmp_path):
    common_text = " ".join(f"common{i}" for i in range(17_000))
    overviews = (
        [common_text] * 5
        + ["bonsai pruning wire"] * 3
        + ["sourdough starter crumb"] * 3
    )
    books = [
        {"title": "." * i, "overview": overview}
        for i, overview in enumerate(overviews, 1)
    ]
    clustered_df = learned.learned_gap_themes(
        spark, write_tables(tmp_path, book_observations=books)
    )
    themes = values(clustered_df.orderBy("title"), "theme")
    assert len(set(themes)) == len(set(zip(themes, overviews))) == 3


def test_rare_cover_type_affects_predicted_price(spark, tmp_path):
    prices = {f"binding {i}": 100_000 for i in range(12)}
    cover_types = [*prices] * 30 + ["leather"] * 20
    books = [
        {
            "title": str(i),
            "cover_type": cover_type,
            "standard_price_vnd": prices.get(cover_type, 200_000),
        }
        for i, cover_type in enumerate(cover_types)
    ]
    predictions_df = learned.learned_list_prices(
        spark, write_tables(tmp_path, book_observations=books)
    )
    for actual, predicted in values(
        predictions_df, "known_price_vnd", "predicted_price_vnd"
    ):
        assert predicted == pytest.approx(actual, rel=0.15)


@pytest.fixture(params=["awkward", "empty", "one train book", "one test book"])
def scarce_dir(request, folders, tmp_path):
    if request.param in folders:
        return folders[request.param]
    title = {"one train book": "b", "one test book": "a"}[request.param]
    book = {
        "title": title,
        "overview": "!",
        "standard_price_vnd": 5,
        "is_bestseller": True,
    }
    label = {"book_id": book_id(title), "udc_code": "7"}
    return write_tables(tmp_path, book_observations=[book], book_categories=[label])


def test_predictions_are_valid_on_edge_case_inputs(spark, scarce_dir):
    books = run_sql_definition(scarce_dir, "clean_books")
    titles_with_overview = {book["title"] for book in books if book["overview"]}

    classes = collect_rows(learned.learned_book_classes(spark, scarce_dir))
    assert sorted(values(classes, "title")) == sorted(titles_with_overview)
    assert set(values(classes, "predicted_code")) <= (
        set(values(split_train_test(classes)[0], "label_code")) or {None}
    )

    prices = collect_rows(learned.learned_list_prices(spark, scarce_dir))
    assert len(prices) == len(books)
    for price in values(prices, "predicted_price_vnd"):
        assert 0 < price < math.inf if split_train_test(prices)[0] else price is None

    scores = values(learned.learned_bestseller_scores(spark, scarce_dir), "score")
    assert len(scores) == len(books)
    assert all(0 <= score <= 1 for score in scores)

    themes = collect_rows(learned.learned_gap_themes(spark, scarce_dir))
    assert sorted(values(themes, "title")) == sorted(
        titles_with_overview - set(values(read_rows(scarce_dir, HOLDINGS), "title"))
    )
    assert set(values(themes, "theme")) <= set(range(27))


def test_scores_are_constant_for_single_class_training_data(spark, tmp_path):
    books = [
        {"title": str(i), "publisher": str(i % 3), "review_count": i} for i in range(30)
    ]
    scored_df = learned.learned_bestseller_scores(
        spark, write_tables(tmp_path, book_observations=books)
    )
    assert len(set(values(scored_df, "score"))) == 1


@pytest.mark.parametrize(
    ("query", "prediction", "new_answer"),
    [
        (learned.learned_book_classes, "predicted_code", {"udc_code": "2"}),
        (learned.learned_list_prices, "predicted_price_vnd", {"standard_price_vnd": 7}),
        (learned.learned_bestseller_scores, "score", {"is_bestseller": True}),
        (learned.learned_gap_themes, "theme", {"udc_code": "2"}),
    ],
)
def test_predictions_ignore_row_order_and_held_out_labels(
    spark, folders, tmp_path, query, prediction, new_answer
):
    tables = {
        name: read_rows(folders["sample"], name)
        for name in (CATEGORIES, HOLDINGS, RULE_TERMS)
    }
    tables[OBSERVATIONS] = run_sql_definition(folders["sample"], "newest_observations")
    before = dict(
        values(
            query(spark, write_tables(tmp_path / "before", **tables)),
            "title",
            prediction,
        )
    )
    for name in (OBSERVATIONS, CATEGORIES):
        random.Random(1).shuffle(tables[name])
        for row in tables[name]:
            if (
                book_id(row["title"]) if name == OBSERVATIONS else row["book_id"] or ""
            ).startswith(("0", "1", "2")):
                row.update(new_answer)
    assert (
        dict(
            values(
                query(spark, write_tables(tmp_path / "after", **tables)),
                "title",
                prediction,
            )
        )
        == before
    )
