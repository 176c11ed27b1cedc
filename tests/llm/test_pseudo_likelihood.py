"""Test the masked language model. Shuffled texts are intentionally corrupted test inputs."""

import math
import random

import numpy as np
import pytest

from edgewalk.llm.pseudo_likelihood import MaskedLanguageModel
from edgewalk.llm.window_network import WindowNetwork
from tests.llm.conftest import sort_by_repr


def compute_perplexities(model, corpus):
    return (
        model.score(corpus).orderBy("doc_id").toArrow()["pseudo_perplexity"].to_numpy()
    )


def test_gradient_matches_finite_differences_and_probabilities_sum_to_one():
    network = WindowNetwork(symbols=5, classes=3, embedding=2, hidden=4)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(network.initial_parameters(np.ones(3), 0)))
    windows = rng.integers(5, size=(7, 4))
    targets = rng.integers(3, size=7)

    def compute_loss(params):
        return -network.log_probabilities(params, windows, targets).mean()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert network.gradient(parameters, windows, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
    class_log_probs = network.log_probabilities(
        parameters, windows[[0, 0, 0]], np.arange(3)
    )
    assert np.exp(class_log_probs).sum() == pytest.approx(1)


def test_untrained_scores_match_unigram_frequencies(docs, sharded_plans):
    rows = [
        (1, "a a a a b b c"),
        (1, "a a a a b b c"),
        (None, "a, D"),
        (2, None),
        (3, " "),
    ]
    model = MaskedLanguageModel.fit(
        docs(rows, "token count row"), epochs=0, frequent_tokens=2
    )
    # Add-one smoothing: rare tokens have weight count + 1, and an unseen token has weight 1.
    weights = {"a": 9, "b": 4, "c": 3, ",": 2, "D": 2, "new": 1}
    rows += [(4, "new c " * 100_000)]
    scored = sort_by_repr(model.score(docs(rows, "partial rare row")).collect())
    for (doc_id, text), row in zip(sort_by_repr(rows), scored, strict=True):
        tokens = (text or "").replace(",", " ,").split()
        log_likelihood = sum(
            math.log(weights[token] / sum(weights.values())) for token in tokens
        )
        perplexity = (
            pytest.approx(math.exp(-log_likelihood / len(tokens)), rel=1e-5)
            if tokens
            else None
        )
        assert row == (
            doc_id,
            len(tokens),
            pytest.approx(log_likelihood, rel=1e-5),
            perplexity,
        )


def test_model_uses_bidirectional_context(docs):
    rng = random.Random(0)
    texts = [
        " ".join(f"left{n} right{n} . ." for n in rng.choices(range(8), k=200))
        for _ in range(60)
    ]
    model = MaskedLanguageModel.fit(
        docs(enumerate(texts)), epochs=2, merges=1, mask_rate=1
    )
    # With one-sided context, one token in four would have eight equally likely values.
    assert compute_perplexities(model, docs(enumerate(texts[:1])))[0] < 0.75 * 8 ** (
        1 / 4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(docs, shared_rows):
    rows = shared_rows("documents", "doc_id", "text")
    model = MaskedLanguageModel.fit(docs(rows[100:]))
    held_out = [(doc_id, text) for doc_id, text in rows[:100] if len(text) > 500]
    shuffled = [
        (
            doc_id,
            " ".join(random.Random(doc_id).sample(text.split(), len(text.split()))),
        )
        for doc_id, text in held_out
    ]
    has_lower_perplexity = compute_perplexities(
        model, docs(held_out)
    ) < compute_perplexities(model, docs(shuffled))
    assert has_lower_perplexity.mean() > 0.85


def test_empty_input(docs):
    model = MaskedLanguageModel.fit(docs([]), merges=1)
    assert model.score(docs([])).collect() == []
    assert compute_perplexities(model, docs([(1, "all unknown")])) == pytest.approx([1])
