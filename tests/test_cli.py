"""The command-line runner finds every job and lists it."""

from keyloom.__main__ import jobs, main


def test_every_runner_is_a_job():
    found = jobs()
    for name in ("load_music", "albums_by_decade_and_country", "load_weather", "search_term_index",
                 "keyword_counts_batch", "stream_keyword_counts", "clean_performers"):
        assert name in found
    assert all(callable(fn) for fn in found.values())


def test_list_prints_each_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert len(out.strip().splitlines()) == len(jobs())
    assert "style_distribution" in out


def test_run_writes_the_result(spark, scratch, sf0001):
    import os

    target = os.path.join(scratch, "cli_output")
    assert main(["run", "top_styles_with_others", sf0001, "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0
