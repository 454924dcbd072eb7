"""The archive profile covers every kept post, and an archive without posts reads as empty."""

from __future__ import annotations

from feedlens.plans.clustering import profile_and_cluster_posts
from feedlens.plans.posts import keyword_filter_posts
from feedlens.plans import streams
from feedlens.streaming.archive import read_archive


def test_an_archive_without_posts_is_empty(spark, tmp_path):
    assert read_archive(spark, str(tmp_path / "none")).collect() == []


def test_the_profile_reads_every_kept_post(spark, small_dir, tmp_path, monkeypatch):
    def capped(*args, **kwargs):
        raise AssertionError("the profile must not use the capped collection")

    monkeypatch.setattr(streams, "collect_post_archive", capped)
    examples = profile_and_cluster_posts(spark, small_dir, output_dir=str(tmp_path))
    archived = read_archive(spark, str(tmp_path / "collect" / "archive" / "archive"))
    assert archived.count() == keyword_filter_posts(spark, small_dir).count()
    assert 0 < examples.count() <= 100
