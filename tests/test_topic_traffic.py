"""Test that scores for multiple topics are propagated in a single row per edge."""

import random

from edgewalk.models.topics import predict_topics
from tests.brute_force import LINKS_SCHEMA, symmetrize_pairs
from tests.comparison import rows
from tests.work import work_done


def test_topic_scores_are_packed_into_one_row_per_edge(spark, frame):
    rng = random.Random(2)
    topic_by_vertex = {v: "abcdefghijk"[v // 50] for v in range(550)}
    links = [
        (v, v // 50 * 50 + rng.randrange(50)) for v in topic_by_vertex for _ in range(4)
    ]
    links += [(999, vertex) for vertex in topic_by_vertex]
    labelled_df = frame(
        [(v, topic_by_vertex[v]) for v in range(0, 550, 3)],
        "vertex BIGINT, topic STRING",
    )
    targets = range(1, 550, 30)
    with work_done(spark) as metrics:
        targets_df = frame([(vertex,) for vertex in targets], "vertex BIGINT")
        predicted = rows(
            predict_topics(frame(links, LINKS_SCHEMA), labelled_df, targets_df)
        )
    assert predicted == [(vertex, topic_by_vertex[vertex]) for vertex in targets]
    assert metrics.most_rows <= 2 * len(symmetrize_pairs(links))
