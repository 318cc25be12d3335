"""A star load that stopped midway changes nothing for readers and is repaired by running it again."""

import pytest

from bodega.jobs import star
from bodega.session import _VERIFIED, ensure_loaded


def test_reload_after_stop_equals_clean_load(spark, data_root, monkeypatch):
    summary = sorted(map(tuple, star.load_flight_star(spark, data_root).collect()))
    fact = sorted(map(str, star.booking_fact(spark, data_root).collect()))

    def stop(*args):
        raise RuntimeError("stopped")

    # The next load writes its dimensions and stops before the fact.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(star.bs, "look_up_keys", stop)
        star.load_flight_star(spark, data_root)
    _VERIFIED.clear()
    assert sorted(map(str, star.booking_fact(spark, data_root).collect())) == fact
    again = sorted(map(tuple, star.reload_flight_star_after_stop(spark, data_root).collect()))
    assert again == summary


def test_a_load_is_published_only_when_finished(spark, scratch_dir):
    loads = []

    def load(value, fail=False):
        def run(folder):
            loads.append(folder)
            spark.range(value).write.mode("overwrite").parquet(f"{folder}/t")
            if fail:
                raise RuntimeError("stopped")

        return run

    def stored(folder):
        return spark.read.parquet(f"{folder}/t").count()

    first = ensure_loaded(spark, scratch_dir, "v1", load(1))
    with pytest.raises(RuntimeError):
        ensure_loaded(spark, scratch_dir, "v2", load(2, fail=True))
    assert stored(first) == 1
    assert ensure_loaded(spark, scratch_dir, "v1", load(9)) == first
    second = ensure_loaded(spark, scratch_dir, "v2", load(2))
    assert second != first and (stored(first), stored(second)) == (1, 2)
    _VERIFIED.clear()
    assert ensure_loaded(spark, scratch_dir, "v2", load(9)) == second
    assert len(loads) == 3
    assert ensure_loaded(spark, scratch_dir, "v2", load(3), force=True) == first and stored(first) == 3
