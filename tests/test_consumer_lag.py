"""Tests for computing consumer lag from pre-aggregated topic messages."""

from random import Random

from tallyweir.operators.partitions import preaggregate_between_commits, consumer_lag
from tallyweir.sources.tables import CONSUMER_COMMITS, TOPIC_MESSAGES
from tests.support import collect_sorted


def make_message(
    partition: int | None, offset: int | None, arrived_at: float | None
) -> tuple:
    return offset, partition, arrived_at, None, None, None


def test_aggregates_messages_between_commits_into_one_row(table):
    topic_df = table(TOPIC_MESSAGES, [make_message(0, i, i) for i in range(300)])
    commits_df = table(
        CONSUMER_COMMITS, [(0, "g", 99, 100), (0, "g", 199, 200), (0, "g", 199, 200)]
    )
    assert collect_sorted(preaggregate_between_commits(commits_df, topic_df)) == [
        (0, 99, 0),
        (0, 199, 100),
        (0, 299, 200),
    ]
    assert collect_sorted(
        preaggregate_between_commits(commits_df.limit(0), topic_df)
    ) == [(0, 299, 0)]
    assert (
        collect_sorted(preaggregate_between_commits(commits_df, topic_df.limit(0)))
        == []
    )


def test_preaggregation_preserves_lag_with_out_of_order_null_and_duplicate_rows(table):
    rng = Random(3)

    def random_position() -> tuple:
        offset = rng.randrange(-5, 25)
        jitter = rng.randrange(-5, 25)
        offset = offset * 1000 + rng.choice([-1, 0, 1])
        return rng.choice([0, 1, 2, None]), offset, (offset // 1000 + jitter // 5) * 100

    rows = [make_message(*random_position()) for _ in range(600)]
    rows += [
        *rows[:50],
        make_message(1, 9000, None),
        make_message(2, None, 700),
        make_message(2, None, None),
    ]
    positions = [random_position() for _ in range(60)] + [
        (0, None, 500),
        (0, 5000, None),
        (7, 1, 1),
    ]
    topic_df = table(TOPIC_MESSAGES, rows)
    commits_df = table(
        CONSUMER_COMMITS,
        [(partition, "g", ts, offset) for partition, offset, ts in positions * 2],
    )

    expected = collect_sorted(consumer_lag(commits_df, topic_df))
    assert len(expected) > 30
    assert (
        collect_sorted(
            consumer_lag(commits_df, preaggregate_between_commits(commits_df, topic_df))
        )
        == expected
    )
