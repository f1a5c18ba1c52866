"""The deliveries that a replay reads, on a small made-up set."""

from feeds_fixture import scenario
from starload.plans.daily import DailyLoad
from starload.sources.deliveries import lines_loaded
from starload.sources.feeds import FEEDS


class Reading(DailyLoad):
    """Reads the deliveries of each run instead of loading them."""

    def run(self, run_ts, run_date, **kw):
        read = {feed.name: self.delivery(feed, run_ts) for feed in FEEDS if self.schedule.files_for(feed.name, run_ts)}
        return run_ts, {name: (set(lines.inputFiles()), sorted(map(str, lines.select(sorted(lines.columns)).collect())))
                        for name, lines in read.items()}


def test_runs_of_a_replay_read_their_own_deliveries_only(spark, tmp_dir):
    data = scenario(spark, f"{tmp_dir}/data")
    load = Reading(spark, data, f"{tmp_dir}/warehouse")
    runs = load.replay(start_after="2024-02-26", upto="2024-03-02")
    assert len(runs) == 5
    files = [name for _, read in runs for names, _ in read.values() for name in names]
    assert len(files) == len(set(files))  # no file is read by two runs
    for run_ts, read in runs:
        for feed in FEEDS:
            if feed.name in read:
                lines = lines_loaded(spark, data, feed, load.schedule, only_ts=run_ts)
                assert read[feed.name][1] == sorted(map(str, lines.select(sorted(lines.columns)).collect()))
    assert sum(len(read["sales"][1]) for _, read in runs if "sales" in read) == 3
    assert load.split is None  # a later run reads the feeds again
