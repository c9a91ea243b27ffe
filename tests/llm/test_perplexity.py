import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table, words
from vecferry.llm import queries
from vecferry.llm.kneser_ney import train_language_model
from vecferry.llm.perplexity import apply_perplexity_cutoff, score_perplexity
from vecferry.llm.vocabulary import Vocabulary

DOCS_SCHEMA = "doc_id long, lang string, text string"
START, END, UNKNOWN = "<s>", "</s>", "<unk>"


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in self.lower(text)}
        counts = {
            3: Counter(trigram for text in texts for trigram in self.trigrams(text))
        }
        counts[2] = Counter(ngram[1:] for ngram in counts[3])
        counts[1] = Counter(ngram[1:] for ngram in counts[2])
        self.discounts = {
            order: self.estimate(Counter(c.values())) for order, c in counts.items()
        }
        self.after = defaultdict(Counter)
        for ngram, n in (counts[1] + counts[2] + counts[3]).items():
            self.after[ngram[:-1]][ngram[-1]] = n

    @staticmethod
    def lower(text):
        return [word.encode().lower() for word in words(text)]

    @staticmethod
    def estimate(count_of_counts):
        if all(count_of_counts[k] for k in (1, 2, 3)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def trigrams(self, text):
        tokens = [
            START,
            START,
            *(w if w in self.known else UNKNOWN for w in self.lower(text)),
            END,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.known) + 2)
        )
        next_counts = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        discounted_count = (
            next_counts[ngram[-1]] - discounts[min(next_counts[ngram[-1]], 3)]
        )
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            discounted_count + backoff_mass * lower_order_prob
        ) / next_counts.total()

    def perplexity(self, text):
        trigrams = Counter(self.trigrams(text))
        neg_log_likelihood = -sum(
            n * math.log(self.probability(t)) for t, n in trigrams.items()
        )
        return math.exp(neg_log_likelihood / trigrams.total())


def generate_skewed_text(seed, n_words=80):
    """Generate synthetic text with heavily skewed word frequencies."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(n_words)
    )


@pytest.mark.parametrize(("portions", "n_partitions"), [(2, 8), (1, 70)])
def test_perplexity_matches_reference_model(spark, configure, portions, n_partitions):
    training_texts = {
        "en": [generate_skewed_text(seed) for seed in range(80)]
        + [generate_skewed_text(0), None, "w1 " * 3000],
        None: [generate_skewed_text(-seed) for seed in range(30)],
        "tiny": ["a"],
    }
    rows = [(0, lang, text) for lang, texts in training_texts.items() for text in texts]
    model = train_language_model(table(spark, rows, DOCS_SCHEMA))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_skewed_text(0),
        *(generate_skewed_text(f"new{seed}") for seed in range(10)),
    ]
    docs = [
        (i, lang, text)
        for lang in (*training_texts, "unseen")
        for i, text in enumerate(texts)
    ]
    docs += [docs[8], (None, "en", texts[0])]
    configure({"spark.sql.shuffle.partitions": n_partitions})
    actual = score_perplexity(
        table(spark, docs, DOCS_SCHEMA), model, portions=portions
    ).collect()

    assert Counter(row[:2] for row in actual) == Counter(doc[:2] for doc in docs)
    reference_models = {
        lang: ReferenceKneserNey(texts) for lang, texts in training_texts.items()
    }
    for doc_id, lang, n_tokens, perplexity in actual:
        text = texts[doc_id or 0]
        if lang == "unseen":
            assert n_tokens is perplexity is None
        else:
            assert n_tokens == len(words(text)) + 1
            assert perplexity == pytest.approx(
                reference_models[lang].perplexity(text), rel=1e-5
            )


@pytest.mark.parametrize("frequent_words", [0, 20])
def test_perplexity_is_independent_of_broadcast_vocabulary_size(spark, frequent_words):
    texts = [generate_skewed_text(seed) for seed in range(40)]
    docs = table(spark, [(i, "en", text) for i, text in enumerate(texts)], DOCS_SCHEMA)
    reference_model = ReferenceKneserNey(texts[:30])
    model = train_language_model(
        docs.where("doc_id < 30"), frequent_words=frequent_words
    )
    assert len(Vocabulary(*model.vocabulary.value).words) <= frequent_words
    actual = score_perplexity(docs, model, portions=1).sort("doc_id").collect()
    assert [row.perplexity for row in actual] == pytest.approx(
        list(map(reference_model.perplexity, texts))
    )
    tokens = [*reference_model.known, END, UNKNOWN]
    assert sum(
        reference_model.probability((b"w1", b"w2", token)) for token in tokens
    ) == pytest.approx(1)


def test_cutoff_is_per_language_and_keeps_ties(spark):
    rows = [(i, "en", 1, 10.0 + i) for i in range(10)] + [(20, "en", None, None)]
    rows += [(30 + i, None, 1, 500.0 + 100 * min(i, 7)) for i in range(10)]
    scores = table(
        spark, rows, "doc_id long, lang string, n_tokens long, perplexity double"
    )
    actual = collect_by_id(apply_perplexity_cutoff(scores, 0.8))
    assert len(actual) == len(rows) and {
        i for i, row in actual.items() if not row.kept
    } == {8, 9}


def test_empty_input_and_empty_training_set(spark):
    empty_df = table(spark, [], DOCS_SCHEMA)
    single_doc_df = table(spark, [(1, "en", "a b")], DOCS_SCHEMA)
    model = train_language_model(empty_df)
    assert (
        apply_perplexity_cutoff(score_perplexity(empty_df, model, portions=1)).collect()
        == []
    )
    assert (
        apply_perplexity_cutoff(score_perplexity(single_doc_df, model, portions=1))
        .first()
        .kept
    )


def test_rejection_rate_is_higher_for_low_quality_documents(spark, data_dir):
    actual = collect_by_id(queries.perplexity_verdicts(spark, data_dir))
    rejected_by_quality = defaultdict(list)
    for label in spark.read.parquet(f"{data_dir}/labels.parquet").collect():
        rejected_by_quality[label.quality].append(not actual[label.doc_id].kept)
    assert fmean(rejected_by_quality[0]) > 0.5 and fmean(rejected_by_quality[1]) < 0.05
