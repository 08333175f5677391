"""Test Viterbi, forward-backward and CRF training against brute-force and naive references."""

from itertools import product

import numpy as np
import pytest

from starwright.llm.chains import SCAN_CHUNK_LENGTH, forward_backward, viterbi
from starwright.llm.crf import fit_crf, get_neighbour_features
from starwright.llm.text import JoinedTexts, is_run_end


def get_chain_ends(*lengths):
    return is_run_end(np.repeat(np.arange(len(lengths)), lengths))


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_viterbi_finds_optimal_path_across_scan_chunks(penalty):
    chain_ends = get_chain_ends(1, 2, 9 * SCAN_CHUNK_LENGTH + 5, 1, SCAN_CHUNK_LENGTH)
    scores = (
        np.random.default_rng(penalty)
        .integers(-9, 1, (len(chain_ends), 3))
        .astype(np.int32)
    )
    best_scores = np.zeros(3)
    for score, is_end in zip(scores, chain_ends):
        best_scores += score
        best_scores = np.maximum(
            best_scores, best_scores.max() - (0 if is_end else penalty)
        )

    path = viterbi(scores, chain_ends, penalty)
    num_switches = ((path != np.roll(path, -1)) & ~chain_ends).sum()
    assert (
        scores[np.arange(len(path)), path].sum() - penalty * num_switches
        == best_scores.max()
    )


def test_viterbi_breaks_ties_without_switching():
    scores = np.array([[0, -2], [-2, 0], [0, 0], [0, 0]], np.int32)
    assert viterbi(scores, get_chain_ends(2, 2), 2).tolist() == [0, 0, 0, 0]


def test_forward_backward_matches_brute_force():
    chain_ends = get_chain_ends(1, 5, 3)
    log_odds = np.random.default_rng(0).normal(0, 2, 9)
    labellings = np.array(list(product([0, 1], repeat=9)))
    switches = (labellings != np.roll(labellings, -1, axis=1)) & ~chain_ends
    weights = np.exp(labellings @ log_odds - 1.5 * switches.sum(axis=1))

    result = forward_backward(log_odds, chain_ends, 1.5)
    assert result.log_partition.sum() == pytest.approx(np.log(weights.sum()))
    assert result.marginals == pytest.approx(weights @ labellings / weights.sum())
    assert result.switches == pytest.approx(weights @ switches / weights.sum())


def test_high_switch_cost_propagates_evidence_across_entire_chain():
    log_odds = np.zeros(20 * SCAN_CHUNK_LENGTH)
    log_odds[[0, -1]] = 3, -1
    result = forward_backward(log_odds, get_chain_ends(len(log_odds)), 100.0)
    assert result.marginals == pytest.approx(1 / (1 + np.exp(-2)))


def test_crf_uses_sequence_context_to_outperform_noisy_feature():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(6000) < 0.03) % 2 == 1
    noisy_features = (labels ^ (rng.random(6000) < 0.25)).astype(np.uint64)[None]
    chain_ends = get_chain_ends(3000)

    model = fit_crf(noisy_features[:, :3000], labels[:3000], chain_ends)
    assert model.switch_cost == pytest.approx(np.log(0.97 / 0.03), abs=0.4)
    assert (
        np.mean(
            (model.marginals(noisy_features[:, 3000:], chain_ends) > 0.5)
            == labels[3000:]
        )
        > 0.88
    )


def test_neighbour_features_do_not_cross_text_boundaries():
    before, after = get_neighbour_features(
        np.array([[1, 2, 3]], np.uint64), get_chain_ends(2, 1)
    ).view(np.int64)
    assert (before.tolist(), after.tolist()) == ([-1, 1, -1], [2, -1, -1])


def test_word_hash_is_independent_of_position_and_case():
    first = JoinedTexts(["Éte, x1", "éTE"])
    second = JoinedTexts(["", "\U0001f600 éte"])
    a, b, c = first.hashes(*first.words())
    assert a == c != b and second.hashes(*second.words()).tolist() == [a]
    assert second.spans(*second.words()).to_pylist() == [[], [{"start": 2, "end": 5}]]
