"""Property-based tests of invariants that must hold for any input rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfsight.operators import books, ledger
from shelfsight.schemas import LEDGER, OBSERVATIONS, SELECTION
from tests.support import assert_same_rows, day, table, values

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
TITLES = [None, "", "a", "A"]
TIMES = [day(0), day(1), day(1.01)]


def rows(**choices):
    row_strategy = st.fixed_dictionaries(
        {name: st.sampled_from(options) for name, options in choices.items()}
    )
    return st.lists(row_strategy, min_size=6, max_size=20)


@few_examples
@given(
    readings=rows(
        title=TITLES,
        extracted_at=[None, *TIMES],
        author=[None, "x"],
        keywords=[None, [], [None], ["k"]],
    )
)
def test_latest_observations_ignore_order_duplicates_and_superseded_rows(
    spark, readings
):
    latest_df = books.latest_observations(table(spark, OBSERVATIONS, *readings))
    reordered_df = table(
        spark, OBSERVATIONS, *readings[::-1], *readings[::2]
    ).repartition(3)
    assert_same_rows(books.latest_observations(reordered_df), latest_df)
    assert books.get_book_upserts(reordered_df, latest_df).isEmpty()


@few_examples
@given(
    actions=rows(
        title=TITLES, action=[None, "BUY", "RETURN"], action_at=[None, *TIMES]
    ),
    grid=rows(title=TITLES, checked=[None, False, True]),
)
def test_checkout_is_idempotent(spark, actions, grid):
    ledger_df = table(spark, LEDGER, *actions)
    selection_df = table(spark, SELECTION, *grid)
    committed_df = ledger.checkout_actions(
        selection_df, ledger.owned_titles(ledger_df)
    ).withColumn("action_at", F.lit(day(2)))
    assert ledger.checkout_actions(
        selection_df, ledger.owned_titles(ledger_df.unionByName(committed_df))
    ).isEmpty()


@few_examples
@given(
    actions=rows(title=TITLES, action=[None, "BUY", "BUY", "RETURN"], action_at=TIMES)
)
def test_open_ownership_periods_match_owned_titles(spark, actions):
    ledger_df = table(spark, LEDGER, *actions)
    open_periods_df = ledger.ownership_periods(ledger_df).where(F.isnull("owned_until"))
    assert sorted(values(open_periods_df, "title")) == sorted(
        values(ledger.owned_titles(ledger_df), "title")
    )
