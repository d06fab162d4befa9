"""Test every job that produces exact results against its reference SQL, run in DuckDB."""

import pytest

from tenorline.plans import (
    dashboard,
    dashboard_sql,
    feed,
    feed_sql,
    graph,
    graph_sql,
    ingest,
    ingest_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    people,
    people_sql,
    tags,
    tags_sql,
    upkeep,
    upkeep_sql,
)
from tests import samples
from tests.support import assert_matches_sql, write_tables

STATEMENTS = [
    (feed.read_feed_json, feed_sql.FEED_MESSAGES),
    (feed.track_terms, feed_sql.TERM_MATCHES),
    (feed.filter_languages, feed_sql.POSTS_IN_LANGUAGES),
    (feed.sample_posts, feed_sql.SAMPLED_POSTS),
    (feed.clean_text, feed_sql.CLEANED_TEXTS),
    (feed.flatten_posts, feed_sql.FLAT_POSTS),
    (feed.split_sentences, feed_sql.POST_SENTENCES),
    (feed.score_sentences, feed_sql.SENTENCE_SCORES),
    (feed.score_phrases_and_emoticons, feed_sql.PHRASE_SCORES),
    (feed.top_tag_sentiment_from_posts, feed_sql.TOP_TAG_SENTIMENT),
    (feed.publish_tracked_posts, feed_sql.TRACKED_SENTENCES),
    (feed.publish_sampled_posts, feed_sql.SAMPLED_SENTENCES),
    (feed.stream_posts_to_tables, feed_sql.POST_TAG_ROWS),
    (feed.backfill_sentences_from_posts, feed_sql.POST_SENTENCE_ROWS),
    (feed.apply_delete_notices, feed_sql.POSTS_AFTER_DELETES),
    (feed.feed_to_tag_cloud, feed_sql.FEED_TAG_CLOUD),
    (ingest.explode_sentences, ingest_sql.LINE_ITEMS),
    (ingest.ingest_lines_to_sentences, ingest_sql.LINE_SENTENCE_ROWS),
    (ingest.ingest_lines_to_tags, ingest_sql.LINE_TAG_ROWS),
    (ingest.quarantine_lines, ingest_sql.REJECTED_LINES),
    (ingest.upsert_sentences, ingest_sql.UPSERTED_SENTENCES),
    (ingest.upsert_tags, ingest_sql.UPSERTED_TAGS),
    (ingest.resume_ingest_after_stop, ingest_sql.HOURLY_TOTALS),
    (ingest.ingest_batch_counts, ingest_sql.ARRIVAL_COUNTS),
    (ingest.ingest_with_ledger, ingest_sql.LEDGER_ENTRIES),
    (ingest.ingest_into_namespaces, ingest_sql.NAMESPACE_SIZES),
    (ingest.export_scored_lines, ingest_sql.EXPORTED_LINES),
    (ingest.replay_store, ingest_sql.REPLAYED_SENTENCES),
    (dashboard.dashboard_refresh, dashboard_sql.WATCHED_PANELS),
    (dashboard.total_hits, dashboard_sql.TOTAL_HITS),
    (dashboard.time_histogram, dashboard_sql.TIME_HISTOGRAM),
    (dashboard.location_facet, dashboard_sql.LOCATION_FACET),
    (dashboard.facet_with_buckets, dashboard_sql.LOCATION_BUCKETS),
    (dashboard.value_series, dashboard_sql.VALUE_SERIES),
    (dashboard.mean_sentiment_by_tag, dashboard_sql.TAG_MEANS),
    (dashboard.tags_by_mean_sentiment, dashboard_sql.TOP_AND_BOTTOM_TAGS),
    (dashboard.tag_cloud, dashboard_sql.TAG_CLOUD),
    (dashboard.result_pages, dashboard_sql.RESULT_PAGES),
    (dashboard.result_page, dashboard_sql.SECOND_PAGE_BY_SENTIMENT),
    (dashboard.scroll_search_results, dashboard_sql.SCROLLED_HITS),
    (dashboard.export_facets, dashboard_sql.EXPORTED_FACETS),
    (dashboard.top_field_values, dashboard_sql.TOP_FIELD_VALUES),
    (dashboard.search_term, dashboard_sql.ROWS_AT_LOCATION),
    (dashboard.search_any, dashboard_sql.WATCHED_HITS),
    (dashboard.search_wildcard, dashboard_sql.WILDCARD_MATCHES),
    (dashboard.search_place_names, dashboard_sql.HITS_PER_PLACE_NAME),
    (dashboard.search_exists, dashboard_sql.FIELD_COMPLETENESS),
    (dashboard.time_range_hits, dashboard_sql.HITS_PER_SPAN),
    (dashboard.histogram_auto_gap, dashboard_sql.HISTOGRAM_PER_SPAN),
    (dashboard.run_saved_searches, dashboard_sql.SAVED_SEARCH_RESULTS),
    (graph.load_graph_vertices, graph_sql.VERTICES),
    (graph.load_graph_edges, graph_sql.EDGES),
    (graph.reload_graph, graph_sql.GRAPH_CHANGES),
    (graph.load_country_edges, graph_sql.RESIDENTS),
    (graph.load_retweet_edges, graph_sql.REPOSTS),
    (graph.walk_stored_graph, graph_sql.WALK_PATH_COUNTS),
    (graph.lines_to_graph_rankings, graph_sql.RANKINGS_AFTER_MERGE),
    (graph.find_vertices, graph_sql.USER_VERTICES),
    (graph.out_degree, graph_sql.POSTS_PER_USER),
    (graph.hop_out, graph_sql.USERS_MENTIONED_BY_AUTHOR),
    (graph.hop_in, graph_sql.USERS_MENTIONING_PUBLIC_FIGURE),
    (graph.neighbourhood_edges, graph_sql.NEIGHBOURHOOD),
    (graph.check_graph_integrity, graph_sql.INTEGRITY_PROBLEMS),
    (graph.negative_sentences_in_period, graph_sql.NEGATIVE_SENTENCES),
    (people.most_active_users, people_sql.MOST_ACTIVE_USERS),
    (people.user_degrees, people_sql.USER_DEGREES),
    (people.explode_mentions, people_sql.MENTIONS),
    (people.user_timelines, people_sql.TIMELINES),
    (people.user_interactions, people_sql.INTERACTIONS),
    (people.sentiment_toward_users, people_sql.SENTIMENT_TOWARD_USERS),
    (people.post_sentiment, people_sql.POST_SENTIMENT_CLASSES),
    (people.top_tags_for_user, people_sql.TOP_TAGS_FOR_USER),
    (people.top_users_for_tag, people_sql.TOP_USERS_FOR_TAG),
    (people.top_tags_per_user, people_sql.TOP_TAGS_PER_USER),
    (people.top_users_per_tag, people_sql.TOP_USERS_PER_TAG),
    (people.top_tags_about_user, people_sql.TOP_TAGS_ABOUT_USER),
    (people.users_with_shared_tags, people_sql.SIMILAR_USERS),
    (people.topic_influence_rank, people_sql.TOPIC_INFLUENCE),
    (people.user_distances, people_sql.DISTANCES),
    (people.user_components, people_sql.COMPONENTS),
    (tags.tag_sentiment_by_hour, tags_sql.HOURLY_SHARES),
    (tags.daily_tag_rollup, tags_sql.DAILY_ROLLUP),
    (tags.sentiment_by_country, tags_sql.COUNTRY_SENTIMENT),
    (tags.trending_tags, tags_sql.TRENDING_TAGS),
    (tags.tag_opinion_by_user, tags_sql.TAG_OPINION),
    (tags.sentiment_shift_alerts, tags_sql.SHIFT_ALERTS),
    (tags.related_tags, tags_sql.RELATED_TAGS),
    (upkeep.tag_table, upkeep_sql.DERIVED_TAGS),
    (upkeep.repair_tag_table, upkeep_sql.TAG_REPAIRS),
    (upkeep.collapse_redelivered_posts, upkeep_sql.REDELIVERED_POSTS),
    (upkeep.rescore_stored_tables, upkeep_sql.SENTIMENT_TRANSITIONS),
    (live.live_panels, live_sql.LATEST_PANELS),
    (live.live_search_panels, live_sql.SEARCHED_PANELS),
    (live.replay_live_panels, live_sql.PANELS_AFTER_EACH_BATCH),
    (live.live_histogram, live_sql.BUCKET_COUNTS),
    (live.live_most_active_users, live_sql.MOST_ACTIVE_ON_STREAM),
    (live.live_graph_edges, live_sql.EDGE_OCCURRENCES),
    (live.live_posting_bursts, live_sql.POSTING_BURSTS),
    (live.live_tag_sentiment, live_sql.SLIDING_SENTIMENT),
    (learning.evaluate_lexicon, learning_sql.LEXICON_CONFUSION),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **samples.edge_case_tables())


@pytest.fixture(params=STATEMENTS, ids=[job.__name__ for job, _ in STATEMENTS])
def pair(request):
    return request.param


def test_job_matches_sql_on_feed_tables(spark, data_dir, pair):
    job, statement = pair
    assert assert_matches_sql(
        job(spark, data_dir), statement, data_dir
    ), "no rows would prove nothing"


@pytest.mark.thorough
def test_job_matches_sql_on_edge_case_rows(spark, odd_dir, pair):
    job, statement = pair
    assert_matches_sql(job(spark, odd_dir), statement, odd_dir)


@pytest.mark.thorough
def test_job_matches_sql_on_empty_tables(spark, tmp_path, pair):
    job, statement = pair
    # The producer requires at least one tracked term to start, so that table gets one row.
    empty_dir = write_tables(tmp_path, tracked_terms=[("zelvara",)])
    assert_matches_sql(job(spark, empty_dir), statement, empty_dir)
