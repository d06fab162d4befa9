"""Tests for the trained models, using held-out accuracy and synthetic data with known ground truth."""

import json
import random
import re
from itertools import accumulate, batched
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    length,
    regexp_replace,
    sort_array,
)

from tenorline import schemas
from tenorline.learning import outside_model, topics
from tenorline.learning.boundaries import SentenceSplitter
from tenorline.learning.classifier import SentimentClassifier
from tenorline.learning.model_scorer import ModelScorer
from tenorline.operators.cooccurrence import Cooccurrence
from tenorline.operators.scoring import LexiconScorer
from tenorline.plans import feed, learning
from tenorline.sources.dataset import Dataset
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.store import Store
from tenorline.streaming.consumer import PostConsumer
from tests.samples import LEXICON, edge_case_tables, raw_post
from tests.support import parse_utc, collect_sorted_rows, run_sql, table, write_tables


def test_classifier_beats_baseline_on_held_out_ratings(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(
        learning.learn_sentiment_classifier(spark, data_dir, out=str(tmp_path))
    )
    held_out = run_sql(
        "SELECT rating_id, label FROM rated_sentences WHERE rating_id % 5 = 0", data_dir
    )[1]
    assert {row[:2] for row in rows} == set(held_out) and all(
        row[2] in (-1, 0, 1) for row in rows
    )

    (report,) = [
        json.loads(path.read_text())
        for path in Path(tmp_path, "accuracy").glob("*/part-*")
    ]
    labeled = [(label, predicted) for _, label, predicted in rows if label is not None]
    assert report["accuracy"] == pytest.approx(
        sum(a == b for a, b in labeled) / len(labeled)
    )
    assert report["accuracy"] > report["baseline_accuracy"] + 0.25


def test_saved_classifier_handles_negation_case_and_empty_input(spark, tmp_path):
    ratings = [
        ("so glorp today", 1),
        ("so blick today", -1),
        ("so it is today", 0),
        ("today", 0),
    ] * 20
    SentimentClassifier.train(table(spark, ratings, "sentence string, label int")).save(
        str(tmp_path)
    )
    expected = {
        "GLORP": 1,
        "glorp": 1,
        "not glorp": -1,
        "blick!": -1,
        "unseen": 0,
        "": 0,
        None: 0,
    }
    sentences = table(spark, [(s,) for s in expected], "sentence string")
    assert (
        dict(
            collect_sorted_rows(
                SentimentClassifier.load(spark, str(tmp_path)).predict(sentences)
            )
        )
        == expected
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_and_predict(held_out_label):
        ratings = [
            (n, "glorp", held_out_label) if n % 5 == 0 else (n, "other", n % 2)
            for n in range(60)
        ]
        data_dir = write_tables(tmp_path / str(held_out_label), rated_sentences=ratings)
        return collect_sorted_rows(
            learning.learn_sentiment_classifier(spark, data_dir),
            "rating_id",
            "predicted",
        )

    assert train_and_predict(1) == train_and_predict(-1)


def test_learned_polarities_match_lexicon(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(
        learning.learn_word_polarity(spark, data_dir, out=str(tmp_path))
    )
    word_counts_sql = r"""
        SELECT word, count(*) AS n, word IN (SELECT word FROM polarity_lexicon)
        FROM (SELECT unnest(list_distinct(regexp_extract_all(
                  regexp_replace(lower(sentence), '[^\x00-\x7F]', '', 'g'), '[a-z'']+'))) AS word
              FROM stored_sentences WHERE sentiment IS NOT NULL) GROUP BY word HAVING n >= 10"""
    assert {(word, n, in_lexicon) for word, n, _, in_lexicon in rows} == set(
        run_sql(word_counts_sql, data_dir)[1]
    )

    strong_words_sql = "SELECT word, value FROM polarity_lexicon WHERE kind = 'polar' AND abs(value) >= 0.25"
    lexicon_polarities = dict(run_sql(strong_words_sql, data_dir)[1])
    pairs = [
        (polarity, lexicon_polarities[word])
        for word, _, polarity, _ in rows
        if word in lexicon_polarities
    ]
    new_words = {
        word: polarity for word, _, polarity, in_lexicon in rows if not in_lexicon
    }
    assert (
        sum(learned * expected > 0 for learned, expected in pairs)
        >= 0.9 * len(pairs)
        > 0
    )
    assert sum(abs(p) for p, _ in pairs) / len(pairs) >= 2 * sum(
        map(abs, new_words.values())
    ) / len(new_words)
    assert (
        dict(
            collect_sorted_rows(
                Snapshots(spark, str(tmp_path), schemas.LEXICON).read(), "word", "value"
            )
        )
        == new_words
    )


def test_splitter_learns_abbreviations_and_sentence_starters(spark):
    rng = random.Random(2)
    words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]

    def make_clause():
        return " ".join(rng.choices(words, k=6))

    texts = [
        f"{make_clause()} Dr. Lee {make_clause()}. However {make_clause()} e.g. {make_clause()}! However {make_clause()}."
        for _ in range(60)
    ]
    splitter = SentenceSplitter.train(
        table(spark, [(text,) for text in texts], "text string")
    )
    model = splitter.model.collect()
    assert {row.word for row in model if row.abbreviation} == {"dr", "e.g"}
    assert {row.word for row in model if row.starter} == {"however"}

    posts = [
        (1, "Ask Dr.  Lee (e.g. now). We saw the dr. However it rained"),
        (2, None),
        (3, " "),
        (4, "Dr."),
    ]
    assert collect_sorted_rows(
        splitter.split(table(spark, posts, "id int, text string"), "id")
    ) == [
        (1, 0, "ask dr.  lee (e.g. now)."),
        (1, 1, "we saw the dr."),
        (1, 2, "however it rained"),
        (4, 0, "dr."),
    ]


def test_abbreviation_detection_tolerates_noisy_punctuation_and_ignores_repeated_final_word(
    spark,
):
    rng = random.Random(5)
    words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]

    def make_clause():
        return " ".join(rng.choices(words, k=8))

    # Synthetic posts: most abbreviations are well formed, some are not, and one slogan is heavily duplicated.
    variants = ["Prof.", "approx."] * 6 + ["Prof.,", "approx..", "Prof", "approx"]
    texts = [
        f"{make_clause()} {variant} {make_clause()}! {make_clause().capitalize()}."
        for variant in variants * 40
    ]
    texts += [f"Vote for lemonade. {make_clause().capitalize()}." for _ in range(2000)]
    model = SentenceSplitter.train(
        table(spark, [(text,) for text in texts], "text string")
    ).model
    assert collect_sorted_rows(model.filter("abbreviation"), "word") == [
        ("approx",),
        ("prof",),
    ]


def test_splitter_disambiguates_initials_ordinals_and_ellipses_by_next_token(spark):
    rng = random.Random(8)
    words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]

    def make_clause():
        return " ".join(rng.choices(words, k=5))

    def make_sentence(infix=""):
        return (
            f"{make_clause().capitalize()} {infix} {make_clause()}{rng.choice('..!')}"
        )

    # Synthetic posts with names after initials, dates with ordinals, and ellipses.
    infixes_by_post = [
        (f"{rng.choice('BCDFGH')}. Bach", f"{day}. Mai", "...", "b c d f g h", "")
        for day in range(1, 40)
    ]
    texts = [" ".join(map(make_sentence, infixes)) for infixes in infixes_by_post]
    splitter = SentenceSplitter.train(
        table(spark, [(text,) for text in texts], "text string")
    )
    assert ("0 mai",) in collect_sorted_rows(
        splitter.model.filter("collocation"), "word"
    )
    assert collect_sorted_rows(splitter.model.filter("name"), "word") == [("bach",)]

    expected = [
        ["We heard J. S. Bach play."],
        ["Take plan B.", "Worda is next."],
        ["Come on 31. Mai or the 2. time."],
        ["We got 12.", "Wordb got more."],
        ["Well... perhaps not.", "So…", "Wordc ... Wordd!"],
        ["we got 12.", "they got more...", "oh well"],
    ]
    posts = table(
        spark,
        [(post_id, " ".join(sentences)) for post_id, sentences in enumerate(expected)],
        "id int, text string",
    )
    assert collect_sorted_rows(
        splitter.with_sentences(posts, "found"), "id", "found"
    ) == list(enumerate(expected))


def test_splitter_beats_abbreviation_only_baseline_on_concatenated_sentences(
    spark, data_dir
):
    dataset = Dataset(spark, data_dir)
    splitter = SentenceSplitter.train(dataset.raw_posts.read())
    sentences = [
        row.sentence.replace('"', "")
        for row in dataset.rated_sentences.read().dropna().sort("rating_id").collect()
    ]
    groups = list(
        batched([s for s in sentences if re.fullmatch(r"\S[^|\n\r]*[.!?…]", s)], 5)
    )
    posts = table(
        spark,
        [(post_id, " ".join(group)) for post_id, group in enumerate(groups)],
        "id int, text string",
    )

    def compute_precision_recall(predicted_groups):
        def get_boundaries(sentence_groups):
            return {
                (n, end)
                for n, group in enumerate(sentence_groups)
                for end in accumulate(len(s.split()) for s in group[:-1])
            }

        predicted = get_boundaries(predicted_groups)
        expected = get_boundaries(groups)
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    abbreviation_lookbehinds = "".join(
        rf"(?<!\b{re.escape(row.word)}\.)"
        for row in splitter.model.filter("abbreviation").collect()
    )
    baseline = compute_precision_recall(
        [
            re.split(
                rf"(?i)(?<=[.!?]){abbreviation_lookbehinds}[ \t]+", " ".join(group)
            )
            for group in groups
        ]
    )
    precision, recall = compute_precision_recall(
        [
            row.found
            for row in splitter.with_sentences(posts, "found").sort("id").collect()
        ]
    )
    assert precision > baseline[0] and recall > baseline[1]
    assert min(precision, recall) > 0.99


def test_learned_splitter_yields_fewer_sentences_without_losing_text(spark, data_dir):
    def count_non_whitespace_chars(sentences):
        text = array_join(
            sort_array(collect_list(regexp_replace("sentence", r"\s", ""))), ""
        )
        return collect_sorted_rows(sentences.groupBy("id").agg(length(text)))

    learned = learning.learn_sentence_boundaries(spark, data_dir)
    rule_based = feed.split_sentences(spark, data_dir)
    assert count_non_whitespace_chars(learned) == count_non_whitespace_chars(rule_based)
    assert learned.count() < rule_based.count()


def test_learn_topics_recovers_synthetic_topics(spark, tmp_path):
    rng, rows = random.Random(4), []
    for post_id in range(240):
        topic = post_id % 12
        words = [f"t{topic}_{n}" for n in rng.sample(range(5), 3)] + [
            "everywhere",
            f"once{post_id}",
        ]
        rows += [
            (word, str(post_id), 0, parse_utc("2024-03-14"), "ann", None, topic / 16)
            for word in words
        ]
    actual = learning.learn_topics(
        spark, write_tables(tmp_path, stored_tags=rows)
    ).collect()
    assert sum(row.hits for row in actual) == len(rows)
    topic_rows = [row for row in actual if row.topic != topics.NO_TOPIC]
    assert len(topic_rows) == 12
    for row in topic_rows:
        (prefix,) = {tag.split("_")[0] for tag in row.top_tags.split()}
        assert (row.tags, row.posts, row.hits, row.mean_sentiment) == (
            5,
            20,
            60,
            int(prefix[1:]) / 16,
        )


def test_assign_topics_ignores_reposts_and_assigns_rare_tags_by_cooccurrence(spark):
    def make_tag_rows(post_id, *words):
        return [
            (word, str(post_id), 0, parse_utc("2024-03-14"), "ann", None, 0.5)
            for word in words
        ]

    rows = []
    for post_id in range(400):
        rows += make_tag_rows(
            post_id,
            *[f"t{post_id % 10}_{suffix}" for suffix in "abc"],
            "everywhere",
            f"once{post_id}",
        )
    rows += (
        make_tag_rows(0, "rare")
        + make_tag_rows(10, "rare", "torn")
        + make_tag_rows(11, "torn")
    )
    for post_id in range(400, 600):
        rows += make_tag_rows(post_id, f"@fan{post_id}", "much", "copied", "slogan")
    topic_by_tag = dict(
        collect_sorted_rows(topics.assign_topics(table(spark, rows, schemas.TAGS)))
    )
    assert topic_by_tag == {
        f"t{n}_{suffix}": f"t{n}_a" for n in range(10) for suffix in "abc"
    } | {"rare": "t0_a"}


def test_most_repeated_tags_get_a_topic(spark, data_dir):
    tags = Dataset(spark, data_dir).tags.read()
    repeated_tags = (
        tags.groupBy("tag")
        .agg(count_distinct("tweetid").alias("posts"))
        .filter("posts > 1")
    )
    assert (
        repeated_tags.join(topics.assign_topics(tags), "tag").count()
        >= 0.6 * repeated_tags.count()
    )


@pytest.mark.parametrize("size", [8, 9])
def test_cooccurrence_emits_all_pairs_regardless_of_basket_size(spark, size):
    tags = table(
        spark,
        [(post_id, f"tag{n}") for post_id in "ab" for n in range(size)],
        "tweetid string, tag string",
    )
    assert (
        Cooccurrence(tags, ["tweetid"], block_size=4, giant_size=8).pairs().count()
        == size * (size - 1) // 2
    )


def test_streams_raw_posts_to_tags_with_external_model(spark, tmp_path):
    def load_model():
        scores = {"LOUD words!": 7.0, "loud words!": -0.25, "Nothing here": 0.0}
        return lambda sentences: [scores[sentence] for sentence in sentences]

    posts = [
        raw_post(1, "LOUD words! loud words! LOUD words! Nothing here"),
        raw_post(2, None),
    ]
    data_dir = write_tables(tmp_path, raw_posts=posts)
    store = Store(spark, str(tmp_path / "out"))
    PostConsumer(store, ModelScorer(outside_model.ExternalModel(load_model))).catch_up(
        Dataset(spark, data_dir).raw_posts.stream()
    )
    assert collect_sorted_rows(
        store.sentences.read(), "sentence_line", "sentence", "sentiment"
    ) == [
        (0, "loud words!", 1.0),
        (1, "loud words!", -0.25),
        (3, "nothing here", 0.0),
    ]
    assert collect_sorted_rows(store.tags.read(), "tag", "sentence_line") == [
        ("loud", 0),
        ("loud", 1),
        ("words", 0),
        ("words", 1),
    ]


def test_streaming_with_stub_model_produces_expected_scores(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_posts=[raw_post(1, "A good day. Not good. Plain words.")]
    )
    actual = collect_sorted_rows(
        learning.stream_tags_with_outside_model(spark, data_dir),
        "tag",
        "sentence_line",
        "sentiment",
    )
    assert actual == [("good", 0, 0.5), ("good", 1, -0.25)]


def test_lexicon_scorer_can_be_used_as_sentence_model(spark):
    posts = table(spark, edge_case_tables()["raw_posts"], schemas.RAW_POSTS)
    lexicon_scorer = LexiconScorer(table(spark, LEXICON, schemas.LEXICON))
    assert collect_sorted_rows(
        ModelScorer(lexicon_scorer).score_posts(posts)
    ) == collect_sorted_rows(lexicon_scorer.score_posts(posts))


def test_streaming_with_trained_models_matches_batch_and_agrees_with_lexicon(
    spark, data_dir, tmp_path
):
    stored = learning.stream_posts_with_models(spark, data_dir, str(tmp_path))
    sentences = SentenceSplitter.load(spark, str(tmp_path / "splitter")).split(
        Dataset(spark, data_dir).raw_posts.read(), "id"
    )
    predictions = SentimentClassifier.load(spark, str(tmp_path / "model")).predict(
        sentences
    )
    expected = set(
        collect_sorted_rows(
            predictions.withColumn("id", col("id").cast("string")),
            "id",
            "sentence",
            "predicted",
        )
    )
    actual = set(collect_sorted_rows(stored, "tweet_id", "sentence", "sentiment"))
    assert actual <= expected and len(actual) > 0.9 * len(expected)
    assert (
        stored.agg(F.sum("tag_rows")).first()[0]
        == Store(spark, str(tmp_path / "store")).tags.read().count()
    )
    report = spark.read.json(str(tmp_path / "agreement")).first()
    assert (
        report.positive_agreeing > report.positive_opposed
        and report.negative_agreeing > report.negative_opposed
    )


def test_external_model_receives_raw_sentence_text(spark):
    def load_model():
        scores = {"LOUD!": 7.0, "Café 🙂.": -0.25, "unknown": None}
        return lambda sentences: [scores[sentence] for sentence in sentences]

    posts = [
        raw_post(1, "LOUD! Café 🙂. LOUD! unknown"),
        raw_post(2, None),
        raw_post(3, "no author", None),
    ]
    scored = outside_model.score_posts(
        table(spark, posts, schemas.RAW_POSTS), load_model
    )
    assert collect_sorted_rows(scored, "sentence_no", "sentence", "score") == [
        (0, "loud!", 1.0),
        (1, "caf .", -0.25),
        (2, "loud!", 1.0),
        (3, "unknown", 0.0),
    ]


def test_stub_model_scores_and_import_loader(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_posts=[raw_post(1, "A good day. Not good. 42.")]
    )
    scored = learning.score_with_outside_model(spark, data_dir)
    assert collect_sorted_rows(scored, "sentence_no", "score") == [
        (0, 0.5),
        (1, -0.25),
        (2, 0.0),
    ]
    assert outside_model.make_import_loader("builtins:list")() == []
    with pytest.raises(ValueError):
        outside_model.make_import_loader("no_function")


@pytest.mark.parametrize("rows", [edge_case_tables(), {}], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "job",
    [
        learning.learn_sentiment_classifier,
        learning.learn_word_polarity,
        learning.learn_sentence_boundaries,
        learning.learn_topics,
    ],
)
def test_training_handles_edge_case_and_empty_tables(spark, tmp_path, job, rows):
    job(spark, write_tables(tmp_path, **rows)).collect()
