"""Tests for deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

from __future__ import annotations

import random
from itertools import product

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.comparison import tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    create_df,
    random_text,
)
from weektwo.llm.deobfuscation import build_lattice
from weektwo.llm.toxicity import fit_toxicity

LABELS = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "moron", "stupid", "trash", "worthless"]
HARMLESS = "you are a good little book keeper and it will look well"
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "l0$3r": "loser",
    "M0R0N!!": "moron",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "7r@5h": "trash",
    "w0rth1e55": "worthless",
    "stuuuupiiid": "stupid",
    "morron": "moron",
    "looooser": "loser",
    "lloosseerr": "loser",
    "worthlessss": "worthless",
    "i d i o t": "idiot",
    "t.r.a.s.h.": "trash",
    "stu-pid": "stupid",
    "a m 0 r 0 n": "a moron",
    "t r a s h  l o s e r": "trash loser",
    "idiot,loser": "idiot loser",
    "m\N{CYRILLIC SMALL LETTER O}r\N{CYRILLIC SMALL LETTER O}n": "moron",
    "\N{GREEK CAPITAL LETTER TAU}R4S\N{GREEK CAPITAL LETTER ETA}": "trash",
    "id\N{ZERO WIDTH SPACE}i\N{SOFT HYPHEN}ot": "idiot",
    "ｓｔｕｐｉｄ": "stupid",
    "𝐥 𝐨 𝐬 𝐞 𝐫": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        insults = rng.sample(INSULTS, rng.randint(1, 3)) if doc_id % 5 == 0 else []
        texts.append(
            " ".join([random_text(rng, 60), *insults, HARMLESS, random_text(rng, 20)])
        )
    corpus_df = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "label", "toxic", "cues"
    )
    return fit_toxicity(
        corpus_df,
        create_df(spark, LABELS, ((n, int(n % 5 == 0)) for n in range(1, 600))),
    )


def applied(spark, column_fn, texts):
    return [
        value for (value,) in tuples(documents(spark, texts).select(column_fn("text")))
    ]


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    texts = [*OBFUSCATED_WORDS, f'"{HARMLESS.title()}," (2024)!', None, "... 42"]
    restored = applied(spark, model.deobfuscator.restore, texts)
    assert restored == [*OBFUSCATED_WORDS.values(), HARMLESS, "", ""]


def test_preserves_non_latin_words(spark, model):
    texts = ["ссора на море", "και το νερό", "good корова"]
    assert applied(spark, model.deobfuscator.restore, texts) == texts


@settings(deadline=None, max_examples=40)
@given(st.text("ost10$.\N{GREEK SMALL LETTER NU}", min_size=1, max_size=4))
def test_decode_returns_minimum_cost_path(model, token):
    assume(any(map(str.isalpha, token)))
    channel_costs: dict[tuple, float] = {}
    for path in product(*build_lattice(token)):
        substitutions, costs = zip(*path)
        words = tuple("".join(substitutions).split())
        channel_costs[words] = min(sum(costs), channel_costs.get(words, float("inf")))
    total_costs = {
        w: cost + model.deobfuscator.cost(" ".join(w))
        for w, cost in channel_costs.items()
    }
    decoded = tuple(model.deobfuscator.decode(token).split())
    assert total_costs[decoded] == pytest.approx(min(total_costs.values()))


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    rng = random.Random(2)
    clean_texts = [f"{random_text(rng, 80)} {HARMLESS}" for _ in OBFUSCATED_WORDS] + [
        random_text(rng, 200_000)
    ]
    toxic_texts = [
        f"{text} {insult}"
        for text, insult in zip(clean_texts, [*OBFUSCATED_WORDS, "m o r o n"])
    ]
    assert (
        min(applied(spark, model.score, toxic_texts))
        >= 0.5
        > max(applied(spark, model.score, clean_texts))
    )


def test_detects_single_insult_when_trained_on_cooccurring_insults(spark):
    rng = random.Random(3)
    insults_by_doc = [rng.sample(INSULTS, 5) if n % 5 == 0 else [] for n in range(400)]
    corpus_df = documents(
        spark,
        [" ".join([random_text(rng, 40), *insults]) for insults in insults_by_doc],
    )
    labels_df = create_df(
        spark,
        LABELS,
        ((n, int(bool(insults))) for n, insults in enumerate(insults_by_doc)),
    )
    assert min(applied(spark, fit_toxicity(corpus_df, labels_df).score, INSULTS)) >= 0.5


def fit_model(spark, extra_toxic_texts, **options):
    """Fit a model on 400 synthetic texts (every fifth has one insult) plus `extra_toxic_texts`."""
    rng = random.Random(4)
    insults_by_doc = [
        [INSULTS[n % len(INSULTS)]] if n % 5 == 0 else [] for n in range(400)
    ]
    texts = [
        " ".join([random_text(rng, 40), *insults]) for insults in insults_by_doc
    ] + extra_toxic_texts
    labels = enumerate(
        [len(insults) for insults in insults_by_doc] + [1] * len(extra_toxic_texts)
    )
    return fit_toxicity(
        documents(spark, texts), create_df(spark, LABELS, labels), **options
    )


@pytest.mark.parametrize("own_words", [0, 3], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_dominate_training(spark, own_words):
    rng = random.Random(5)
    long_text = f"{random_text(rng, 20_000)} idiot"
    fitted_model = fit_model(
        spark, [f"{long_text} {random_text(rng, own_words)}" for _ in range(100)]
    )
    clean_texts = [random_text(rng, 40) for _ in range(20)]
    assert min(applied(spark, fitted_model.score, INSULTS)) >= 0.5
    assert max(applied(spark, fitted_model.score, clean_texts)) < 0.5


def test_training_texts_are_deduplicated_before_sampling(spark):
    text = f"{random_text(random.Random(6), 200)} idiot"
    baseline, duplicated = (
        fit_model(spark, [text] * copies, per_class=400) for copies in (1, 3000)
    )
    assert duplicated.weights == pytest.approx(baseline.weights)
    assert (duplicated.background, duplicated.base_rate) == pytest.approx(
        (baseline.background, baseline.base_rate)
    )


def test_edge_case_and_duplicate_texts_get_minimum_score(spark, model):
    [min_score] = set(
        applied(spark, model.score, [*EDGE_CASE_TEXTS, "a1$." * 20_000] * 2)
    )
    assert 0 <= min_score < 0.05
    assert applied(spark, model.score, []) == []


@pytest.mark.parametrize(
    "labels, expected", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    constant_model = fit_toxicity(
        documents(spark, [None] * len(labels)), create_df(spark, LABELS, labels)
    )
    assert applied(spark, constant_model.score, ["anything"]) == [expected]
