"""Physical-plan properties the jobs rely on at scale."""

from keyloom.plans import maintenance, messages, music, search, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, folder):
    a = music.loaded_albums(spark, folder)
    p = music.loaded_performers(spark, folder)
    return {
        "decade_country": music.albums_by_decade_and_country(a, p),
        "decade_country_sql": music.albums_by_decade_and_country_sql(a, p),
        "style_distribution": music.style_distribution(p),
        "top_styles": music.top_styles_with_others(music.style_distribution(p)),
        "conflicts": music.album_title_collisions(music.deliveries.albums(spark, folder)),
        "approx": music.approx_distinct_performers_per_style(p),
        "clean": maintenance.clean_performers(p),
        "index": search.search_term_index(a, p),
        "weather": weather.loaded_weather(spark, folder),
        "monthly": weather.run_monthly_weather_means(spark, folder),
        "latest": weather.run_latest_readings_per_station(spark, folder),
        "quantiles": weather.run_approx_monthly_temperature_quantiles(spark, folder),
        "keywords": messages.run_keyword_counts_batch(spark, folder),
        "sliding": messages.run_keyword_counts_sliding(spark, folder),
        "dedup": messages.run_keyword_counts_dedup(spark, folder),
        "watermarked": messages.run_keyword_counts_watermarked(spark, folder),
    }


def test_no_python_on_the_row_path(spark, sf001):
    for name, df in _jobs(spark, sf001).items():
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_latest_line_is_aggregated_before_the_shuffle(spark, sf001):
    text = plan(music.loaded_albums(spark, sf001))
    assert "partial_max_by" in text


def test_album_counts_are_reduced_per_performer_before_the_join(spark, sf001):
    a = music.loaded_albums(spark, sf001, ["performer", "year"])
    p = music.loaded_performers(spark, sf001, ["country"])
    text = plan(music.albums_by_decade_and_country(a, p))
    join_at = text.index("Join")
    # the per-(performer, decade) count sits below the join
    assert "functions=[count(1)]" in text[join_at:]


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(weather.run_monthly_weather_means(spark, sf001))
    assert "dewpoint" not in text and "six_hour_precip" not in text
    assert "PushedFilters: [IsNotNull(month), GreaterThanOrEqual(month,3), LessThanOrEqual(month,6)" in text
    text = plan(messages.run_keyword_counts_batch(spark, sf001))
    assert "ReadSchema: struct<received_at:timestamp,text:string>" in text
    text = plan(music.style_distribution(music.loaded_performers(spark, sf001, ["type", "styles"])))
    assert "ReadSchema: struct<name:string,type:string,styles:array<string>,line_no:bigint>" in text


def test_lookups_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(weather.loaded_weather(spark, sf001))
    assert "BroadcastHashJoin" in plan(music.run_unlisted_performer_countries(spark, sf001))


def test_station_filter_runs_before_the_latest_line_shuffle(spark, sf001):
    text = plan(weather.run_monthly_weather_means(spark, sf001))
    semi = text.index("LeftSemi")
    assert "partial_max_by" in text[semi:]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan(weather.run_latest_readings_per_station(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_sketches_aggregate_partially(spark, sf001):
    assert "partial_hll_sketch_agg" in plan(music.run_approx_distinct_performers_per_style(spark, sf001))
    text = plan(weather.run_approx_monthly_temperature_quantiles(spark, sf001))
    # one sketch per station and month is built before the station join
    assert "partial_kll_sketch_agg_float" in text[text.index("Join"):]
    assert "partial_kll_merge_agg_float" in text
