import math
import random
from collections import Counter, defaultdict

import pytest

from galewatch.llm.hash_arrays import MAX_MAPPED_BYTES_KEY
from galewatch.llm.language_model import LanguageModel, fit_language_model
from galewatch.session import session_setting
from tests.comparing import assert_same_rows
from tests.llm.making import (
    as_if_large,
    make_corpus,
    make_edge_case_documents,
    split_words,
)

START, END = object(), object()


def make_zipf_documents(seed, n_documents):
    rng = random.Random(seed)
    texts = (
        [f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60))]
        for _ in range(n_documents)
    )
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts, 1000 * seed)
    ]


def reference_scores(train_rows, eval_rows, order):
    def extract_ngrams(text):
        tokens = [START] * (order - 1) + split_words(text) + [END]
        return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]

    counts = {
        order: Counter(
            ngram for _, text in train_rows for ngram in extract_ngrams(text)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    unigram_counts = Counter(
        ngram[-1] for _, text in train_rows for ngram in extract_ngrams(text)
    )
    discounts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for n, ngram_counts in counts.items():
        t = Counter(ngram_counts.values())
        can_estimate = all(t[k] for k in (1, 2, 3, 4))
        estimated = (
            [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            if can_estimate
            else [0]
        )
        discounts[n] = [0, *(estimated if min(estimated) > 0 else (0.5, 1, 1.5))]
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[n][min(count, 3)]

    def probability(ngram):
        if not ngram:
            return 1 / (len(unigram_counts) + 1)
        lower_order_prob = probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        total = context_totals[ngram[:-1]]
        return (
            (
                count
                - discounts[len(ngram)][min(count, 3)]
                + backoff_mass[ngram[:-1]] * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
    for doc_id, text in eval_rows:
        ngrams = extract_ngrams(text)
        score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        yield {
            "doc_id": doc_id,
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in unigram_counts for ngram in ngrams),
            "base_score": sum(
                math.log10((unigram_counts[ngram[-1]] + 1) / smoothed_total)
                for ngram in ngrams
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(ngrams)),
        }


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_kneser_ney_reference(spark, order):
    train_rows = make_zipf_documents(1, 200) + make_edge_case_documents()[::2]
    eval_rows = (
        train_rows[:20] + make_zipf_documents(2, 40) + make_edge_case_documents()
    )
    model = fit_language_model(make_corpus(spark, train_rows), order)
    assert order == 1 or model.discounts[-1] != [0.5, 1, 1.5]
    assert_same_rows(
        model.score(make_corpus(spark, eval_rows)),
        reference_scores(train_rows, eval_rows, order),
    )


def test_scores_match_reference_with_shuffled_lookups(spark):
    train_rows = make_zipf_documents(1, 200)
    eval_rows = make_zipf_documents(2, 40) + make_edge_case_documents()[:10]
    with as_if_large(spark, shard_records=600), session_setting(
        spark, MAX_MAPPED_BYTES_KEY, 0
    ):
        scores = fit_language_model(make_corpus(spark, train_rows)).score(
            make_corpus(spark, eval_rows)
        )
        assert_same_rows(scores, reference_scores(train_rows, eval_rows, 3))


def test_model_loads_and_scores_from_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    train_rows = make_zipf_documents(1, 30)
    model_dir = "viewfs://models/all/bigrams"
    fit_language_model(make_corpus(spark, train_rows), 2, model_dir)
    scores = LanguageModel.load(spark, model_dir).score(make_corpus(spark, train_rows))
    assert_same_rows(scores, reference_scores(train_rows, train_rows, 2))
    with pytest.raises(FileExistsError):
        fit_language_model(make_corpus(spark, train_rows), 2, model_dir)


def test_text_probabilities_sum_to_one(spark):
    model = fit_language_model(
        make_corpus(spark, list(enumerate([""] * 300 + ["a"] * 60 + ["a a"] * 20)))
    )
    texts = [
        " ".join(
            "a" if n >> bit & 1 else "unknown" for bit in range(n.bit_length() - 1)
        )
        for n in range(1, 2**11)
    ]
    scores = model.score(make_corpus(spark, list(enumerate(texts)))).collect()
    assert 0.9999 < sum(10**row.score for row in scores) <= 1


def test_empty_tables(spark):
    model = fit_language_model(make_corpus(spark, []))
    assert model.score(make_corpus(spark, [])).isEmpty()
    assert tuple(model.score(make_corpus(spark, [(1, "two words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
