"""Generate a small random fleet dataset covering the edge cases the schemas allow.

Values are drawn from short lists, so ties, boundary values, nulls and duplicates are common. All
data, including the secret names and the corrupted documents, is synthetic.
"""

import json
import uuid
from datetime import datetime
from random import Random

from fleetlens.functions.status import FATAL_WAITING_REASONS
from tests.builders import DAY, HOUR, at, exited, waiting

NAMESPACES = ["prod"] * 6 + ["Prod", "dév/ö", "007", " "]
NAMES = ["etl"] * 4 + [
    "spark-app",
    "",
    "a,b",
    "\uff5e",
    "\U0001f600",
    'q"\\',
    "x\r\ny",
    "\\N",
]
PHASES = (
    ["Pending"] * 4
    + ["Running"] * 3
    + ["Succeeded", "Succeeded", "Failed", "pending", None]
)
IMAGES = ["etl:1"] * 6 + ["etl:2", "ETL:1 ", "", None]
QUANTITIES = [
    None,
    "1G",
    "1",
    "1.1G",
    "1.5Gi",
    "500m",
    "2e9",
    "1e15",
    "2e15",
    "4g",
    "1G\n",
    "",
]
SECRET_LISTS = [
    None,
    "",
    "db",
    "db",
    "db,s3",
    "db, s3,,db",
    ",",
    "queue",
    "queue,\x85",
    "s3",
]
MESSAGES = [
    None,
    "",
    " out of 12 pages\n",
    "\x1f\u3000step 7\r\nline 2\xa0",
    "\u200bé 1 %s",
    "\n",
]
CLASSES = ["jobs.A", "jobs.B", "jobs.C", "jobs.sub.D", "jobs.", ".E", "Plain", "jobs.é"]
OPTIONS = [
    "--input-path",
    "--input_path",
    "--inptu-path",
    "--day",
    "--dáy",
    "--Day",
    "-d",
    "",
]
LABEL_SETS = [
    None,
    {},
    {"team": "data"},
    {"team": None},
    {"team": ""},
    {"u": "b", "v": "d"},
    {"v": "d", "u": "b"},
    {"u": "bv-d"},
    {"u": "b,v=d"},
    {"a": "z", "a-b": "c", "Z": "é", "\uff5e": "1", "\U0001f600": "2", "": " "},
    {"spark-role": "custom", "application_name": "etl", "namespace": "prod"},
    {"deterministic_pod_id": "mine"},
]
SETTINGS = {
    "spark.executor.instances": ["2", "007", "1234567", "2\n", "", None],
    "spark.executor.cores": ["4", " 4", None],
    "spark.default.parallelism": ["4", "64", None],
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": ["1", "2", None],
    "spark.jars.packages": ["g:a:1", " g:a:1 , g:a:2,g:a:1,g::3,g:b,\tg:b:1", "", None],
    "spark.driver.host": ["elsewhere"],
    "Spark.Custom ": ["x", None],
}
DEFAULTS = {
    "spark.default.parallelism": "4",
    "spark.executor.memory": "1g",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def build_driver_labels(name: str, namespace: str, user_labels: dict | None) -> dict:
    """Build a driver pod's labels, using the standard library's UUIDv5 for the fingerprint."""
    system_labels = {
        "application_name": name,
        "namespace": namespace,
        "spark-role": "driver",
    }
    labels = system_labels | {
        key: str(value) for key, value in (user_labels or {}).items()
    }
    serialized = "".join("-".join(label) for label in sorted(labels.items()))
    return labels | {
        "deterministic_pod_id": uuid.uuid5(uuid.NAMESPACE_DNS, serialized).hex[:8]
    }


class EdgeCaseFleetGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        logs = {
            "submissions": [self.submission(n) for n in range(400)],
            "supplied_args": [row for n in range(420) for row in self.supplied_args(n)],
            "observations": [row for n in range(120, 420) for row in self.reads(n)],
            "attempts": [row for n in range(500) for row in self.attempts(n)],
            "spark_sessions": [self.session(n) for n in range(250)],
            "pod_changes": [self.change(n) for n in range(300)],
            "lineitem": [self.line_item() for _ in range(30)],
        }
        pod_keys = sorted(
            {
                (namespace, name)
                for namespace in NAMESPACES
                for name in [*NAMES, "x", "y", "z"]
            }
        )
        return {name: self.delivered(rows) for name, rows in logs.items()} | {
            "pods": [
                self.pod(n, *key)
                for n, key in enumerate(pod_keys)
                if self.random() < 0.7
            ],
            "secret_catalog": [self.secret(n) for n in range(25)],
            "conf_defaults": [
                {"conf_key": k, "conf_value": v} for k, v in DEFAULTS.items()
            ],
            "job_classes": [self.job_class(name) for name in CLASSES],
            "arg_declarations": [
                row for name in CLASSES for row in self.declarations(name)
            ],
        }

    def delivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def moment(self) -> float:
        day = self.choice([-1, 0, 0, 0, 1, 6, 7, 9, 20]) * DAY
        return day + self.choice(
            [-300, -0.5, 0, 0, 0.000001, 30, 60, 299, 300, HOUR, 2 * HOUR]
        )

    def some(self, factory, max_size: int) -> list | None:
        return (
            None
            if self.random() < 0.3
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def submission(self, submission_id: int) -> dict:
        return {
            "submission_id": submission_id,
            "submitted_at": at(self.moment()),
            "application_name": self.choice([*NAMES, None]),
            "namespace": self.choice([*NAMESPACES * 2, "", None]),
            "image": self.choice(IMAGES),
            "classpath": self.choice(
                ["jobs.A"] * 12 + [*CLASSES, "jobs.Gone", "gone.A", "", None]
            ),
            "memory_request": self.choice([None] * 9 + QUANTITIES),
            "cpu_request": self.choice([None] * 30 + QUANTITIES),
            "secrets_csv": self.choice([None] * 5 + SECRET_LISTS),
            "user_labels": self.choice([None] * 5 + LABEL_SETS),
        }

    def supplied_args(self, submission_id: int) -> list[dict]:
        return [
            {
                "submission_id": submission_id,
                "pos": pos,
                "option": self.choice(["--input-path", "--day"] * 6 + OPTIONS),
                "value": self.choice(["a", "b", "", None]),
            }
            for pos in range(self.randint(0, 3))
        ]

    def container(self) -> dict | None:
        name = self.choice(["main", "", None])
        message = self.choice(MESSAGES)
        code = self.choice([0, 0, 1, -1, 137, None])
        reason = self.choice(["OOMKilled", "", None])
        return self.choice(
            [
                None,
                {"name": name, "state": None},
                waiting(
                    self.choice(["ContainerCreating", "errimagepull", None]),
                    message,
                    name,
                ),
                waiting(
                    self.choice([*FATAL_WAITING_REASONS, *[None] * 9]), message, name
                ),
                *[exited(code, reason, message, name)] * 4,
            ]
        )

    def reads(self, run_id: int) -> list[dict]:
        start_s = self.moment()
        namespace = self.choice(NAMESPACES)
        name = self.choice(NAMES)
        rows = []
        for seq in range(self.choice([-1, 0, 0, 0, 0, 1]), self.randint(2, 8)):
            observed_s = start_s + self.choice(
                [-1.5, 0, 60, 180, 180.5, 300, 300.000001, HOUR, 2 * DAY]
            )
            rows.append(
                {
                    "run_id": run_id,
                    "seq": seq,
                    "namespace": self.choice([namespace] * 20 + ["moved"]),
                    "pod_name": self.choice([name] * 20 + ["renamed"]),
                    "wait_started_at": at(start_s + self.choice([0] * 20 + [-200])),
                    "observed_at": at(observed_s),
                    "received_at": at(
                        observed_s + self.choice([-5, 0, 0, HOUR, HOUR + 0.5, 8 * DAY])
                    ),
                    "phase": self.choice(PHASES),
                    "container_statuses": self.some(self.container, 3),
                    "init_container_statuses": self.some(self.container, 1),
                }
            )
        return [row for row in rows if self.random() < 0.9]

    def attempts(self, call_id: int) -> list[dict]:
        verb, submission_id = self.choice(
            ["read", "read", "delete", "READ"]
        ), self.randrange(100, 430)
        is_create = verb == "READ" and call_id % 5 > 0
        verb, error_status = ("create", 409) if is_create else (verb, 500)
        return [
            {
                "call_id": call_id,
                "attempt": attempt_number,
                "submission_id": self.choice([submission_id] * 9 + [submission_id + 1]),
                "verb": self.choice([verb] * 9 + ["list"]),
                "attempted_at": at(self.moment()),
                "latency_ms": self.choice([None, 0, self.randrange(50)]),
                "ok": self.random() < 0.4,
                "http_status": self.choice([200, 404, error_status, None]),
                "error": self.choice([f"error {attempt_number}", None]),
            }
            for attempt_number in range(5)
            if self.random() < 0.5
        ]

    def session(self, session_id: int) -> dict:
        conf_keys = self.sample(sorted(SETTINGS), self.randint(0, 3))
        return {
            "session_id": session_id,
            "submission_id": self.randrange(100, 430),
            "opened_at": at(self.moment()),
            "closed_at": self.choice([at(self.moment())] * 5 + [None]),
            "app_name": self.choice([*NAMES, "\x7f\x85\u2028\ufeff"]),
            "namespace": self.choice([*NAMESPACES, "", None]),
            "api_host": self.choice(["10.0.0.1", None]),
            "api_port": self.choice(["443", None]),
            "driver_host": self.choice([f"host-{session_id}", None]),
            "executor_image": self.choice(IMAGES),
            "template_file": f"template-{session_id}",
            "executor_instances": self.choice([2, 2, 999_999, 0, -1, None]),
            "executor_cores": self.choice([4, 4, 999_999, None]),
            "executor_memory": self.choice(["2g", None]),
            "jars_packages": self.choice([None, "", "g:a:2", "g:a:2,g:a:3,h:a:2"]),
            "secrets_csv": self.choice(SECRET_LISTS),
            "extra_conf": self.choice(
                [None, {k: self.choice(SETTINGS[k]) for k in conf_keys}]
            ),
        }

    def pod(self, pod_id: int, namespace: str, name: str) -> dict:
        driver = build_driver_labels(
            self.choice([name, "etl"]), namespace, self.choice(LABEL_SETS[:4])
        )
        executor = {
            "spark-role": "executor",
            "application_name": self.choice([*NAMES, None]),
        }
        variants = [
            driver,
            driver,
            driver | {"node": None},
            driver | {"namespace": None},
            executor,
        ]
        return {
            "pod_id": pod_id,
            "namespace": namespace,
            "pod_name": name,
            "created_at": at(self.moment()),
            "phase": self.choice(PHASES),
            "image": self.choice(IMAGES),
            "memory_request": self.choice(["1G", "1G", None]),
            "cpu_request": self.choice(["1", "1", "1000m"]),
            "labels": self.choice([*variants, executor, self.choice(LABEL_SETS)]),
        }

    def change(self, change_id: int) -> dict:
        def make_status() -> dict | None:
            terminated = {
                "state": {
                    "terminated": {"exitCode": self.choice([0, 1, -9, 2**40, None])}
                }
            }
            return self.choice(
                [
                    terminated,
                    terminated,
                    {"state": {"running": {}}},
                    {"state": None},
                    None,
                ]
            )

        pod = {
            "status": {
                "phase": self.choice(PHASES),
                "containerStatuses": self.some(make_status, 3),
            },
            "Metadata": {"name": "wrong case"},
            "metadata": {
                "name": self.choice([*NAMES, None]),
                "namespace": self.choice([*NAMESPACES, ""]),
                "creationTimestamp": self.choice(["2025-04-14T00:05:38Z", None]),
                "labels": self.choice(LABEL_SETS),
            },
            "spec": {
                "containers": self.some(
                    lambda: self.choice([{"image": "etl:1"}, None]), 2
                )
            },
        }
        pod.pop(self.choice([*pod, *["none"] * 8]), None)
        text = json.dumps(
            pod, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            "{}",
            text[:-1],
            f"[{text}]",
            text * 2,
            f"{text},{text}",
        ]
        return {
            "change_id": change_id,
            "received_at": at(self.moment()),
            "change_type": self.choice(
                ["ADDED", "MODIFIED", "MODIFIED", "DELETED", "added"]
            ),
            "document": self.choice([text, f" {text}\n", text, self.choice(malformed)]),
        }

    def secret(self, secret_id: int) -> dict:
        return {
            "secret_id": secret_id,
            "namespace": self.choice(NAMESPACES),
            "secret_name": self.choice(["db", "db", "s3", "", "unused"]),
            "created_at": at(self.moment()),
            "deleted_at": self.choice([at(self.moment())] * 3 + [None]),
        }

    def job_class(self, name: str) -> dict:
        return {
            "job_class": name,
            "bases": self.some(lambda: self.choice([*CLASSES, "gone.Base", None]), 3),
            "is_abstract": self.choice([True, False, None]),
        }

    def declarations(self, job_class: str) -> list[dict]:
        return [
            {
                "job_class": job_class,
                "depth": depth,
                "name": name,
                "is_argument": self.random() < 0.8,
                "required": self.choice([True, False, None]),
                "tooltip": self.choice([f"depth {depth}", None]),
            }
            for depth in range(3)
            for name in ["input_path", "input-path", "day"]
            if self.random() < 0.5
        ]

    def line_item(self) -> dict:
        ship_dates = [datetime(1999, 12, 31, 23, 59), datetime(2000, 1, 1), None]
        return {"l_orderkey": self.randrange(9), "l_shipdate": self.choice(ship_dates)}
