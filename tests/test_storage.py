import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from fleetlens.operators.archive_reports import verify_archive
from fleetlens.plans.storage import jobs
from fleetlens.sources import scratch
from fleetlens.sources.archive import StatusArchive
from fleetlens.sources.exports import FORMATS, export_table, import_table
from fleetlens.sources.files import write_table
from fleetlens.sources.object_store import (
    COMMIT_PROTOCOL_CONF,
    POD_CREDENTIALS_PROVIDER,
    ObjectStore,
    require_safe_commits,
    object_store_options,
)
from fleetlens.sources.output import Output
from fleetlens.sources.versioned import NUM_BUCKETS_KEY, MAX_CHANGES_KEY
from tests.builders import DAY, write_input_tables, exited, make_df, read, submission
from tests.comparing import to_sorted_rows
from tests.stopping import stopped_while_writing


class TestExports:
    @pytest.mark.parametrize("file_format", FORMATS)
    def test_round_trip_preserves_arbitrary_strings(self, spark, tmp_path, file_format):
        rng = Random(2)
        alphabet = [
            '"',
            "\\",
            "N",
            ",",
            " ",
            "\r",
            "\n",
            "\t",
            "#",
            "\0",
            "\ufeff",
            "\U0001f600",
        ]
        alphabet += ["x00", "x5C"]
        texts = [None, "", '""', "\\N", "\\\\N", "null", "long " * 50_000]
        texts += [f"{chr(code)}a{chr(code)}" for code in range(256)]
        texts += ["".join(rng.choices(alphabet, k=n % 5 + 1)) for n in range(1500)]
        rows = [
            submission(
                n, n + 0.000001, image=text, secrets_csv=text, user_labels={"k": text}
            )
            for n, text in enumerate(texts)
        ]
        rows += [
            submission(
                -1, user_labels={}, submitted_at=datetime(1969, 1, 1, 0, 0, 0, 5, UTC)
            )
        ]
        source_df = make_df("submissions", [*rows, submission(-2)])
        uri = str(tmp_path / "export")
        export_table(source_df, uri, file_format)
        assert to_sorted_rows(
            import_table(spark, uri, file_format, source_df.schema)
        ) == to_sorted_rows(source_df)

    def test_write_does_not_overwrite_existing_table_by_default(self, spark, tmp_path):
        write_table(spark.range(1), str(tmp_path / "table"))
        with pytest.raises(AnalysisException, match="already exists"):
            write_table(spark.range(2), str(tmp_path / "table"))


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return Output(spark, str(tmp_path)).table(
            "table", "key int, value string", ["key"]
        )

    @pytest.fixture
    def rows(self, spark, table):
        return lambda *values: spark.createDataFrame(list(values), table.schema)

    def test_read_returns_latest_row_per_key(self, table, rows):
        assert to_sorted_rows(table.read()) == []
        table.replace(rows((1, "a"), (2, "a"), (3, "a")))
        table.write(rows((1, None), (4, "b")))
        table.change(
            rows((3, "again")), deleted_keys=rows((2, None), (3, None), (9, None))
        )
        assert to_sorted_rows(table.read()) == [(1, None), (3, "again"), (4, "b")]
        assert to_sorted_rows(table.read(before=1)) == [(1, "a"), (2, "a"), (3, "a")]
        lookup_keys_df = rows((1, None), (1, None), (2, None), (4, None)).select("key")
        assert to_sorted_rows(table.read(among=lookup_keys_df)) == [(1, None), (4, "b")]

    def test_version_writes_are_atomic_and_idempotent(self, table, rows):
        with stopped_while_writing("version=3"):
            table.write(rows((1, "half")), version=3)
        assert (table.versions(), to_sorted_rows(table.read())) == ([], [])
        table.write(rows((2, "whole")), version=3)
        table.write(rows((3, "replayed")), version=3)
        assert to_sorted_rows(table.read()) == [(2, "whole")]

    def test_write_differences_skips_unchanged_rows(self, table, rows):
        table.write_differences(rows((1, None), (2, "a")))
        table.write_differences(rows((1, None), (2, None), (3, "a")))
        assert to_sorted_rows(table.written_by(1)) == [(2, None), (3, "a")]
        assert to_sorted_rows(table.read()) == [(1, None), (2, None), (3, "a")]

    def test_read_scans_single_snapshot_after_compaction(self, table, rows, configure):
        configure({MAX_CHANGES_KEY: "2"})
        table.write(rows((1, "a"), (2, "a")))
        table.change(rows((1, "b")), deleted_keys=rows((2, None)))
        table.compact()
        assert to_sorted_rows(table.read()) == [(1, "b")]
        assert all(
            "/snapshots/version=1/" in path for path in table.read().inputFiles()
        )

    def test_replace_clears_buckets_missing_from_snapshot(self, table, rows):
        table.write(rows(*((key, "a") for key in range(50))))
        table.replace(rows((7, "b")))
        assert to_sorted_rows(table.read()) == [(7, "b")]

    def test_lookup_prunes_to_one_bucket_after_bucket_config_change(
        self, table, rows, configure
    ):
        table.write(rows(*((key, "a") for key in range(50))))
        configure({NUM_BUCKETS_KEY: "5"})
        table.write(rows((7, "b"), (8, "b")))
        result_df = table.read(among=table.spark.createDataFrame([(7,)], "key long"))
        assert to_sorted_rows(result_df) == [(7, "b")]
        assert len({Path(path).parent.name for path in result_df.inputFiles()}) == 1

    def test_upserts_compact_only_affected_bucket_and_delete_superseded_dirs(
        self, table, rows, configure
    ):
        configure({MAX_CHANGES_KEY: "2"})
        table.replace(rows(*((key, "first") for key in range(50))))
        for i in range(9):
            table.write(rows((7, str(i))))
        assert dict(to_sorted_rows(table.read())) == dict.fromkeys(
            range(50), "first"
        ) | {7: "8"}
        bucket_dirs = list(Path(table.folder).glob("*/version=[1-9]/bucket=*"))
        assert len({path.name for path in bucket_dirs}) == 1 and len(bucket_dirs) <= 5

    def test_reading_unbucketed_table_raises_instead_of_returning_empty(
        self, table, rows
    ):
        write_table(rows((1, "a")), f"{table.folder}/changes/version=0")
        with pytest.raises(ValueError, match="without buckets"):
            table.read()

    def test_superseded_dirs_from_previous_run_are_listed_but_not_deleted(
        self, table, rows
    ):
        table.write(rows((1, "a")))
        reopened_table = replace(table)
        reopened_table.replace(rows((2, "b")))
        reopened_table.write(rows((3, "c")))
        (superseded_dir,) = reopened_table.superseded()
        assert (
            superseded_dir.endswith("changes/version=0")
            and Path(superseded_dir).exists()
        )


class TestArchive:
    READS = [
        read(1, 0, "Pending", 1),
        read(1, 1, "Failed", DAY, exited(1, None, " x\n"), None),
    ]
    LATE = read(1, 2, "Failed", DAY + 5)

    @pytest.fixture
    def archive(self, spark, tmp_path):
        archive = StatusArchive(Output(spark, str(tmp_path)))
        archive.replace(make_df("observations", self.READS * 2))
        return archive

    def test_round_trip_deduplicates_and_preserves_observations(self, archive):
        assert to_sorted_rows(archive.read().drop("day")) == to_sorted_rows(
            make_df("observations", self.READS)
        )

    def test_backfill_is_idempotent_and_appends_only_to_affected_partitions(
        self, archive
    ):
        def list_data_files() -> set[Path]:
            return set(Path(archive.uri).glob("day=*/part-*"))

        files_before = list_data_files()
        for _ in range(2):
            archive.add(make_df("observations", [*self.READS, self.LATE, self.LATE]))
        assert files_before < list_data_files()
        assert [path.parent.name for path in list_data_files() - files_before] == [
            "day=2025-03-25"
        ]
        assert to_sorted_rows(archive.read(), "seq") == [(0,), (1,), (2,)]

    def test_orphaned_task_output_from_killed_job_is_not_committed(self, archive):
        orphan_dir = Path(
            archive.uri, "_temporary/0/task_202503240000_0001_m_000000/day=2025-03-25"
        )
        orphan_dir.mkdir(parents=True)
        committed_file = next(Path(archive.uri).glob("day=2025-03-25/part-*"))
        shutil.copy(committed_file, orphan_dir / "part-killed.parquet")
        archive.add(make_df("observations", [self.LATE]))
        assert to_sorted_rows(archive.read(), "seq") == [(0,), (1,), (2,)]

    def test_verification_detects_changed_and_missing_observations(self, archive):
        log_rows = [
            self.READS[0],
            self.READS[1] | {"phase": "Succeeded"},
            read(2, 0, None, 2 * DAY),
        ]
        report_df = verify_archive(archive.read(), make_df("observations", log_rows))
        counts = [row[1:] for row in to_sorted_rows(report_df)]
        assert counts == [(1, 1, True), (1, 1, False), (1, 0, False)]

    def test_archiving_overwrites_all_partitions_and_uses_committer_options(
        self, spark, tmp_path
    ):
        output_dir = tmp_path / "out"
        first_input_dir = write_input_tables(tmp_path / "a", observations=self.READS)
        jobs.archive_observations(spark, first_input_dir, str(output_dir))
        committer_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        second_input_dir = write_input_tables(tmp_path / "b", observations=[self.LATE])
        jobs.archive_observations(
            spark, second_input_dir, str(output_dir), **committer_options
        )
        assert [path.name for path in (output_dir / "status_archive").iterdir()] == [
            "day=2025-03-25"
        ]


class TestObjectStore:
    def test_session_settings_configure_committer_and_omit_access_keys(self):
        settings = ObjectStore("https://store.example.test").session_settings()
        assert settings["spark.hadoop.fs.s3a.committer.name"] == "directory"
        assert settings["spark.hadoop.fs.s3a.path.style.access"] == "true"
        assert COMMIT_PROTOCOL_CONF.items() <= settings.items()
        assert not [key for key in settings if key.endswith(".key")]

    @pytest.mark.parametrize(
        "job",
        [
            jobs.object_store_commit,
            jobs.backfill_late_observations,
            jobs.store_attempts,
        ],
    )
    def test_jobs_reject_rename_based_committer(self, spark, odd_dir, job):
        with pytest.raises(ValueError, match="commitProtocolClass"):
            job(spark, odd_dir, "s3a://example-bucket/archive")
        require_safe_commits(
            SimpleNamespace(conf=COMMIT_PROTOCOL_CONF), "s3a://example-bucket/archive"
        )

    def test_write_table_rejects_rename_based_committer(self, spark):
        with pytest.raises(ValueError, match="commitProtocolClass"):
            write_table(spark.range(1), "s3a://example-bucket/table")

    def test_s3a_paths_get_defaults_for_options_not_set_in_session(self):
        session = SimpleNamespace(
            conf={"spark.hadoop.fs.s3a.committer.name": "partitioned"}
        )
        options = object_store_options(session, "s3a://example-bucket/table")
        assert options["fs.s3a.aws.credentials.provider"] == POD_CREDENTIALS_PROVIDER
        assert "fs.s3a.committer.name" not in options
        assert object_store_options(session, "hdfs:///table") == {}


class TestScratch:
    def test_staged_tables_use_shared_dir_and_are_deleted_on_exit(self, spark):
        with scratch.staged(spark, spark.range(3)) as staged_df:
            staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
            assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            assert staged_df.count() == 3
        assert not staging_dir.exists()

    def test_shared_dir_rejects_local_fallback_on_cluster(self):
        local_conf = {"spark.sql.warehouse.dir": "file:/data/warehouse"}
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch.get_shared_dir(
                SimpleNamespace(conf=local_conf, sparkContext=context)
            )

    def test_shared_dir_falls_back_to_warehouse_without_checkpoint_dir(self):
        hdfs_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        shared_dir = scratch.get_shared_dir(
            SimpleNamespace(conf=hdfs_conf, sparkContext=context)
        )
        assert shared_dir == "hdfs:///warehouse/checkpoints"
