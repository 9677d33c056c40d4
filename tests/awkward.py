"""Synthetic test tables, deliberately full of corrupted text, nulls, ties and boundary values.

Values are sampled from small domains, so that equal means, exact thresholds and hot keys all occur.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN = float("nan")
INSTANCE_TYPES = ["small", "large", "twice", "Zürich", "unlisted"]
SCHEDULERS = [
    {"io_scheduler": "none"},
    {"io_scheduler": "none"},
    {
        "io_scheduler": "mq-deadline",
        "mqdeadline_fifo_batch": 16,
        "mqdeadline_writes_starved": 2,
    },
    {
        "io_scheduler": "mq-deadline",
        "mqdeadline_fifo_batch": 4,
        "mqdeadline_writes_starved": 2,
    },
    {"io_scheduler": "bfq", "bfq_low_latency": 0},
    {"io_scheduler": "bfq", "bfq_low_latency": 1},
]
SETTINGS_HEADER = "a,header,with,small_8,as,its,key,that,must,not,count,as,a,line"

CONFIG_FILES = {
    "limits/instance_limits.json": """ {
        "small": {"ncpu": 9, "memory_GiB": 1},
        "large": {"ncpu": 4.9, "memory_GiB": 144, "uncached_iops": 9000, "uncached_bw_mbps": 90.5,
                  "max_data_disks": "8", "uncached_burst_iops": "n/a", "extra": [1, {"ncpu": 2}]},
        "small": {"ncpu": 1.5, "memory_GiB": 0.75, "uncached_iops": 50, "uncached_bw_mbps": 2e1},
        "twice": {"ncpu": 2, "memory_GiB": 10, "uncached_iops": 3000, "uncached_bw_mbps": 30},
        "Zürich": {"ncpu": 2, "memory_GiB": -1.5, "uncached_iops": 0, "uncached_bw_mbps": -0.5},
        "quoted": {"ncpu": "4", "memory_GiB": null, "uncached_iops": true, "uncached_bw_mbps": 5},
        "New": {"ncpu": 8, "memory_GiB": 8, "uncached_iops": 8, "uncached_bw_mbps": 8},
        "added": {"ncpu": 8, "memory_GiB": 8, "uncached_iops": 8, "uncached_bw_mbps": 8},
        "hollow": null, "flat": 7}\n""",
    "limits/disk_limits.json": json.dumps(
        {
            "1024": {
                "size": "big",
                "size_gib": 1024,
                "iops": 5000.9,
                "burst_iops": 6000,
                "bw_mbps": 90,
                "burst_bw_mbps": 95,
            },
            "8": {
                "size": "é",
                "size_gib": 8,
                "iops": 120,
                "burst_iops": 3500,
                "bw_mbps": 25,
                "burst_bw_mbps": 170,
            },
            "08": {
                "size": "pad",
                "size_gib": 8.5,
                "iops": 1,
                "burst_iops": 1,
                "bw_mbps": 1,
                "burst_bw_mbps": 1,
            },
            "16": {
                "size_gib": 16,
                "iops": 0.5,
                "burst_iops": -1,
                "bw_mbps": "25",
                "note": {"x": None},
            },
            "4": {},
        }
    ),
    "limits/instance_defaults.ini": "\r\n".join(
        [
            "default_nr_requests=1",
            *(
                f"[{name}]\r\n\tdefault_max_sectors_kb = 512 \r\ndefault_nr_requests=7\r\ndefault_nr_requests=128\r\n"
                "default_read_ahead_kb=-128\r\ndefault_queue_depth=64\r\n  # default_queue_depth=1\r\n"
                "default_scheduler=none\r\ndefault_wbt_lat_usec=0"
                for name in (
                    "small",
                    "large",
                    "Zürich",
                    "New",
                    "twice",
                    "unlisted",
                    " added ",
                )
            ),
            "[large]\ndefault_queue_depth=64.9\n; comment\n[twice]\ndefault_scheduler\n[]\n=x\nk==v=\n[open\n",
        ]
    ),
    "formula.csv": 'id,description\r\n1,first\r\n2,"a, ""b"""\r\n\r\nx,bad id\r\n1,"again"\r\n"3",\r\n',
    "settings/1.csv": "\r\n".join(
        [
            SETTINGS_HEADER,
            "small,1,8,small_8,1,1,1,1,1,1,bfq,1,1,1",
            "small,x,8,small_8,0,NULL,,2.5,-3,0,mq-deadline,0,NULL,1",
            "small,1,8,small_8,short",
            "large,4,8,large_8,NULL,NULL,NULL,NULL,NULL,NULL,NULL,7,7,0",
            "NULL,4,16,large_16,1, 2,99999999999,4,5,6,kyber,7,8,9",
            "large,4,8,NULL,1,1,1,1,1,1,none,1,1,1",
            "large,4,8,,1,1,1,1,1,1,none,1,1,1",
            "large,4,8,large_1024,1,1,1,1,1,1,none,1,1,1,1",
            "",
        ]
    ),
    "settings/2.csv": f"{SETTINGS_HEADER}\ntwice,2,16,twice_16,1,2,3,4,5,6,,7,8,9",
    "settings/old.csv": f"{SETTINGS_HEADER}\ntwice,2,16,twice_16,1,2,3,4,5,6,none,7,8,9",
    "agendas/mixed.json": json.dumps(
        {
            "disk_kernel_queue_depth": [64, "64", None, "", 2.5, "deep", 8],
            "disk_kernel_read_ahead_kb": [0, 128],
            "disk_kernel_nr_requests": 5,
            "disk_kernel_io_scheduler": [
                "bfq",
                "",
                "none",
                "mq-deadline",
                "kyber",
                "BFQ",
                "bfq",
            ],
            "disk_kernel_mqdeadline_fifo_batch": [4, None, 16],
            "disk_kernel_bfq_low_latency": [0, ""],
        }
    ),
    "agendas/defaults.json": "{}",
    "agendas/foreign_empty.json": '{"disk_kernel_bfq_low_latency": []}',
    "agendas/illegal.json": '{"disk_kernel_io_scheduler": ["kyber"], "disk_kernel_rotational": [0, 1]}',
    "agendas/list.json": "[{}]",
    "agendas/trailing.json": "{} and more",
    "workloads/1_small.j2": (
        "[job]\r\nf={{fio_write_job1_data_filename}} $1 \\ {{  fio_read_job4_data_filename }} }} {{\r\n\r\n"
    ),
    "workloads/1_large.j2": "{{ fio_ncpu|int - 1 }}\n[a]\nn={{fio_ncpu|int - 1}}",
    "workloads/2_small.j2": "n={{ fio_ncpu|int - 1 }}\nm={{\nother }}",
    "workloads/2_large.j2": "",
    "notes.txt": "[not]\nread=at all",
}


def tables(seed):
    """Generate all tables as a mapping from table name to a list of row dictionaries."""
    rng = random.Random(seed)
    return {
        "config_files": [
            {"path": path, "body": body} for path, body in CONFIG_FILES.items()
        ],
        **_make_dimension_tables(),
        "bench_hosts": [_make_host(rng, host_id) for host_id in range(1, 301)],
        "runs": _make_runs(rng),
        "run_staging": _make_staging_rows(rng),
        "timing_logs": _make_log_lines(rng),
        "dat_lines": _make_chunk_lines(rng),
        **_make_retail_tables(rng),
        **_make_wholesale_tables(rng),
        **_make_plans_and_files(rng),
    }


def _maybe_null(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def _make_dimension_tables():
    defaults = {
        "default_max_sectors_kb": 512,
        "default_nr_requests": 128,
        "default_read_ahead_kb": 128,
        "default_queue_depth": 64,
        "default_scheduler": "none",
        "default_wbt_lat_usec": 0,
    }
    vm_rows = [
        (1, "small", 1, 0, 50, 20),
        (2, "large", 4, 144, 0, 25),
        (3, "twice", 2, 10, 3000, 30),
    ]
    vm_rows += [(7, "twice", 2, 10, 1, 1), (5, "unlisted", 2, 2, 7000, 70)]
    disk_rows = [(1, 8, 120, 3500, 25, 170), (2, 16, 9, 9, 9, 9), (3, 16, 8, 8, 8, 8)]
    disk_rows += [(4, 1024, 5000, 6000, 90, 95), (6, 40, 1, 1, 1, 1)]
    vm_columns = (
        "id",
        "instance_type",
        "ncpu",
        "memory_gib",
        "max_iops",
        "max_tput_mbps",
    )
    disk_columns = (
        "id",
        "size_gb",
        "provisioned_iops",
        "burst_iops",
        "provisioned_tput_mbps",
        "burst_tput_mbps",
    )
    return {
        "vm_types": [
            dict(zip(vm_columns, row, strict=True)) | defaults for row in vm_rows
        ],
        "disk_types": [dict(zip(disk_columns, row, strict=True)) for row in disk_rows],
    }


def _make_messy_json(rng, keys):
    values = [0, 7, "7", "-7", 7.5, 7.0, "", None, "None", 2**31, True, [7]]
    text = json.dumps({key: rng.choice(values) for key in keys if rng.random() < 0.7})
    return rng.choice(
        [text] * 6
        + [f"\n {text}\t", text[:-1], f"{text} done", f"[{text}]", "null", "", None]
    )


def _make_host(rng, host_id):
    agendas = [
        "mixed",
        "mixed",
        "defaults",
        "foreign_empty",
        "illegal",
        "list",
        "trailing",
        "gone",
        None,
    ]
    stdout_keys = [
        "queue_depth",
        "nr_requests",
        "Read_ahead_kb",
        "wbt_lat_usec",
        "rotational",
    ]
    play_var_keys = [
        "disk_kernel_queue_depth",
        "disk_kernel_rotational",
        "disk_kernel_bfq_low_latency",
    ]
    play_vars_json = _make_messy_json(rng, play_var_keys)
    scheduler_json = json.dumps(
        {
            "disk_kernel_io_scheduler": rng.choice(
                ["bfq", "mq-deadline", "", "NULL", "noop", None]
            )
        }
    )
    return {
        "host_id": host_id,
        "host_name": f"host-{host_id}",
        "instance_type": rng.choice(
            [
                *INSTANCE_TYPES,
                "small",
                "large",
                "Small",
                "large ",
                "quoted",
                "hollow",
                None,
            ]
        ),
        "disk_size_gb": rng.choice([8, 8, 12, 16, 4, 1024, 2**31 - 1, None]),
        "lun": rng.choice([0, 11, None]),
        "caching": rng.choice(["None", "", None]),
        "formula_id": rng.choice([1, 1, 2, 9, None]),
        "workload_id": rng.choice([1, 1, 2, 3, None]),
        "workload_size": rng.choice(["small", "large", None]),
        "agenda": rng.choice(agendas),
        "revision": rng.choice(['quote " and \\ and \n', "größe 😀", "null", None]),
        "repository": rng.choice(["%s", None]),
        "play_vars": rng.choice([play_vars_json, scheduler_json]),
        "calc_stdout": _make_messy_json(rng, stdout_keys),
    }


def _block(rng):
    latencies = rng.sample(
        ["0", "9", "10", "100", "1000", "20000", "3000000000"], rng.randint(0, 4)
    )
    histogram = {
        "mean": 1.5,
        "bins": {
            latency: rng.choice([0, 1, 1, 5, 49, 99, 999]) for latency in latencies
        },
    }
    io_stats = {
        "bw": rng.choice([0, 10, 10, 10, 20, 20, 30, 900]),
        "iops": rng.choice([0, 2.5]),
        "io_bytes": 2**40,
    }
    io_stats |= {"total_ios": io_stats["bw"] * 7, "runtime": 1000 * len(latencies)}
    io_stats[rng.choice(["clat_ns", "clat_ns", "clat_ns", "clat"])] = histogram
    return {key: value for key, value in io_stats.items() if rng.random() < 0.9}


def document(rng):
    """Generate a JSON result document in which any field may be missing."""

    def make_job():
        fields = {
            "jobname": rng.choice(["scan", "scan", "Scan", "log", ""]),
            "error": rng.choice([0] * 12 + [28, -1]),
            "job options": {"rw": "read"},
            "usr_cpu": rng.choice([0, 1.5]),
            "sys_cpu": 12.25,
            "read": _block(rng),
            "write": _block(rng),
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.8}

    fields = {
        "tool version": rng.choice(["1", "2"]),
        "timestamp": rng.choice(
            [
                0,
                1_700_000_000,
                1_700_000_000,
                1_709_251_199,
                1_709_251_200,
                1_720_000_000,
            ]
        ),
        "jobs": [make_job() for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))],
        "extra": rng.choice(
            [None, [[{"a.b": True}], 1, {"bins": [{"x": 1}]}], {"": {"Bins": {"1": 2}}}]
        ),
    }
    sampled_fields = {key: value for key, value in fields.items() if rng.random() < 0.9}
    return json.dumps(sampled_fields, indent=rng.choice([None, 1]))


def _make_kernel_config(rng):
    base_config = {
        "nr_requests": rng.choice([128, 128, 128, 4]),
        "max_sectors_kb": 512,
        "read_ahead_kb": rng.choice([128, 128, 0, 2048]),
        "queue_depth": rng.choice([64, 64, 8, 16]),
        "wbt_lat_usec": 0,
        "rotational": rng.choice([1, 1, 1, 0]),
    }
    return {
        f"kernel_{name}": value
        for name, value in (base_config | rng.choice(SCHEDULERS)).items()
    }


def _make_runs(rng):
    runs = []
    for run_id in rng.sample(range(1, 5000), 900):
        run = {
            "schedtool": rng.choice([False, None]),
            "settings": rng.choice([1, 2, 3, 4]),
            "workload_id": rng.choice([1, 1, 1, 2]),
            "disk_id": rng.choice([1] * 8 + [2, 3, 4, 99]),
            "disk_device": "sda",
            "vm_id": rng.choice([1] * 8 + [2, 3, 7, 99]),
            **_make_kernel_config(rng),
            "data": rng.choice([document(rng)] * 30 + ["[]", "7", "{}"]),
        }
        if runs and rng.random() < 0.15:
            run = rng.choice(runs[:5] + runs[-5:]) | rng.choice(
                [{}, {}, {"nr_hw_queues": 1}]
            )
        runs.append(run | {"id": run_id})
    zero_bw_run = runs[0] | {
        "workload_id": 3,
        "data": json.dumps({"jobs": [{"jobname": "scan", "read": {"bw": 0}}]}),
    }
    return runs + [
        zero_bw_run | {"id": 5000 + index, "settings": index % 2} for index in range(6)
    ]


def _make_staging_rows(rng):
    file_names = [
        "a-1.json",
        "a-22.json",
        "a-1-1.json",
        "A-1.json",
        "a.json",
        "a-1.json\n",
        "-1.json",
    ]
    rows = []
    for landing_id in rng.sample(range(1, 2000), 500):
        index = {
            "schedtool": rng.choice([True, False, "true", 1, None]),
            "settings": rng.choice([1, 1, 2, "3", 3, 4]),
            "workload_id": rng.choice([1, "1", 2]),
            "disk_size_gb": rng.choice([8] * 6 + ["1024", 16, 5]),
            "disk_device": rng.choice(["sda", ""]),
            "vm_instance_type": rng.choice(
                ["small"] * 6 + ["large", "twice", "Small", ""]
            ),
            **_make_kernel_config(rng),
        }
        for _ in range(rng.choice([0, 0, 0, 1, 1, 3])):
            field = rng.choice(
                [
                    *index,
                    "nr_hw_queues",
                    "kernel_bfq_low_latency",
                    "kernel_mqdeadline_fifo_batch",
                ]
            )
            index[field] = rng.choice(
                [None, None, "", "None", 0, -(2**31), 2**31, 1.5, "1 "]
            )
        texts = [json.dumps(index), document(rng)]
        variants = [
            [text] * 40
            + [text[:-1], f"note\n{text}", text * 2, text + "}", "[]", "", None]
            for text in texts
        ]
        minutes = rng.choice([0, 0, 30, 60, 91]) + 210 * rng.randrange(40)
        rows.append(
            {
                "landing_id": landing_id,
                "file_name": rng.choice(file_names),
                "landed_at": datetime(2024, 7, 29)
                + timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 0, 1])),
                "index_data": rng.choice(variants[0]),
                "run_data": rng.choice(variants[1]),
            }
        )
    return rows + rng.choices(rows[:10], k=60)


def _make_plans_and_files(rng):
    timestamps = [datetime(2024, 8, 1) + timedelta(days=days) for days in (0, 1, 9, 40)]
    sweeps = [
        (rng.choice([1, 1, 1, 999, rng.randrange(2, 20)]), rng.choice(timestamps))
        for _ in range(40)
    ]
    plans = [
        {
            "sweep_id": sweep_id,
            "host_id": host_id,
            "planned_at": planned_at,
            "position": position,
            "settings": 1,
        }
        | {
            "result_file": f"host-{host_id}-{position}.json",
            "schedtool": rng.choice([True, False, None]),
        }
        | {"nr_hw_queues": rng.choice([0, 4, None]), **_make_kernel_config(rng)}
        for sweep_id, (host_id, planned_at) in enumerate(sweeps)
        for position in range(1, rng.randrange(2, 12))
    ]
    file_keys = [("sweep", rng.choice(plans)["result_file"]) for _ in range(150)]
    file_keys += [
        ("keyed", f"host-{host_id}-{formula}.json")
        for host_id in range(1, 301)
        for formula in (1, 2, 9)
    ]
    file_keys += [
        (play, name)
        for play in ("sweep", "keyed", "Sweep")
        for name in ("HOST-1-1.json", "host-1-01.json")
    ]
    files = [
        {"file_id": file_id, "play": play, "file_name": name}
        | {
            "landed_at": rng.choice(timestamps)
            + timedelta(seconds=rng.choice([-1, 0, 1, 10**6]))
        }
        | {
            "body": rng.choice(
                ["{}", '\n{"jobs":\n[]} '] * 6 + ["{", "[]", "", "note {}", None]
            )
        }
        for file_id, (play, name) in enumerate(file_keys)
    ]
    plan_ids = rng.sample(range(len(plans)), len(plans))
    return {
        "planned_runs": [
            plan | {"plan_id": plan_id}
            for plan, plan_id in zip(plans, plan_ids, strict=True)
        ],
        "result_files": files + files[::7],
    }


def _make_log_lines(rng):
    near_matches = [
        "Planning Time: 0.4 ms",
        "time: 1 ms",
        "Time: 12,5 ms",
        "Time: 5",
        "Time:  7 ms",
    ]
    near_matches += [
        "Time: 3ms",
        "Time: -1 ms",
        "",
        "Time: 2 msec",
        "Time:Time: 1 ms",
        "Time: 1. ms",
        "Time: 4 ms ms",
    ]
    lines = []
    for session_id in range(1, 161):
        revision = rng.choice(
            ["mainline"] * 4 + ["next"] * 4 + ["Next", "fix/größe", "", "island"]
        )
        session = {
            "session_id": session_id,
            "host_name": f"host-{session_id % 7 % 4}",
            "revision": revision,
            "scale_gb": 7 if revision == "island" else rng.choice([1, 1, 1, 1, 10, 0]),
        }
        started_at = datetime(2024, 1, 30, 23, 59) + timedelta(days=rng.randrange(4))
        for file_name in rng.sample(
            ["1.out", "01.out", "2.out", "3.out", "4.out", "1234567890.out", "x1.out"],
            5,
        ):
            for line_no in range(1, rng.choice([2, 2, 2, 3, 4])):
                baseline_ms = rng.choice(["0.1", "0.2", "0.3", "0.15", "0.105"])
                sampled_ms = (
                    10 ** rng.randrange(3, 8) if rng.random() < 0.06 else baseline_ms
                )
                value = {"3.out": "0.1", "4.out": rng.choice(["0", "0", "1"])}.get(
                    file_name, sampled_ms
                )
                line = rng.choice(
                    [f"Time: {value} ms"] * 8
                    + [f"Time: {value} ms (00:01.5)", rng.choice(near_matches)]
                )
                log_entry = {
                    "logged_at": started_at + timedelta(seconds=40 * line_no),
                    "line": line,
                }
                lines.append(
                    session | {"file_name": file_name, "line_no": line_no} | log_entry
                )
    return lines + rng.choices(lines, k=100)


def _make_chunk_lines(rng):
    def make_key():
        return rng.choice([*map(str, range(1, 9)), "1", "1", '"2"', ""])

    def make_text():
        return rng.choice(
            [
                "a",
                " b ",
                "NULL",
                "",
                '""',
                '"x|y"',
                '"say ""hi"""',
                "ß\x85\xff",
                '""""',
                "CA",
                "ca",
            ]
        )

    def make_amount():
        return rng.choice(["1.50", "-2", "99999.99", ".5", ""])

    row_factories = {
        "customer": lambda: [
            make_key(),
            make_text(),
            make_key(),
            make_text(),
            make_text(),
            make_text(),
            rng.choice(["2020-02-29", ""]),
            make_text(),
        ],
        "customer_address": lambda: [
            make_key(),
            make_text(),
            make_text(),
            make_text(),
            make_text(),
        ],
        "store_sales": lambda: [
            make_key(),
            make_key(),
            make_key(),
            make_key(),
            make_key(),
            make_amount(),
            make_amount(),
        ],
        "store_returns": lambda: [
            make_key(),
            make_key(),
            make_key(),
            make_key(),
            make_key(),
            make_amount(),
        ],
    }
    bad_values = [
        '"open',
        "x",
        '""',
        "2021-02-29",
        "1.234",
        "100000.00",
        "9" * 19,
        " 1",
        "1|1",
        "2021-1-1",
        "3000000000",
    ]
    lines = []
    for table, make_row in row_factories.items():
        for name in (
            *(f"{table}_{part}.dat" for part in ("1_2", "10_2", "2_2", "1")),
            f"x/{table}_1_2.dat",
        ):
            for line_no in range(1, 41):
                values = make_row()
                is_corrupt_file = name.endswith("_2_2.dat")
                if is_corrupt_file and rng.random() < 0.6:
                    values[rng.randrange(len(values))] = rng.choice(bad_values)
                line = "|".join(values) + (
                    "" if values[-1] and rng.random() < 0.2 else "|"
                )
                line = (
                    rng.choice([line] * 10 + ["", "|", line + "|"])
                    if is_corrupt_file
                    else line
                )
                lines.append(
                    {
                        "file_name": name,
                        "line_no": line_no,
                        "raw": line.encode("latin-1"),
                    }
                )
    return lines


def _make_retail_tables(rng):
    def make_amount(*choices):
        return _maybe_null(rng, Decimal(rng.choice(choices)))

    def make_date():
        anchor = rng.choice(
            [date(2021, 11, 15)] * 3
            + [date(2021, 10, 1)] * 2
            + [date(2022, 11, 1), date(2019, 1, 1)]
        )
        offset = rng.choice(
            [-31, -30, -1, 0, 0, 1, 14, 15, 30, 31, 60, 61, 90, 91, 180, 181, 371, -371]
        )
        return _maybe_null(rng, anchor + timedelta(offset))

    items = [
        {
            "i_item_sk": item_sk,
            "i_item_id": f"P{item_sk // 2}",
            "i_item_desc": rng.choice(["same", None]),
            "i_category": rng.choice(
                ["Garden", "Garden", "Kitchen", "garden", "Audio ", "Émail", None]
            ),
            "i_class": rng.choice(
                [
                    "a",
                    "a",
                    "B",
                    *(f"c{class_id}" for class_id in range(item_sk // 4)),
                    None,
                ]
            ),
            "i_brand": rng.choice(["x", "x", "y", None]),
            "i_manufact_id": rng.choice([1, 2, None]),
            "i_current_price": make_amount("19.99", "20.00", "50.00", "50.01", "50.01"),
        }
        for item_sk in range(1, 241)
    ]
    sales, returns = [], []
    for order_number in range(1, 401):
        for channel in ("store", "catalog", "web", "Store"):
            customer_sk = rng.choice([1, 1, 2, 3, rng.randrange(4, 130)])
            num_lines = (
                rng.choice([1, 2, 3, 3, 4, 4, 16, 21])
                if channel != "Store"
                else rng.choice([0, 0, 1])
            )
            for item_sk in {
                rng.randrange(1, rng.choice([2, 20, 245]))
                for _ in range(num_lines + num_lines // 3)
            }:
                key = {
                    "order_number": order_number,
                    "channel": channel,
                    "item_sk": item_sk,
                }
                sold_date = make_date()
                ship_date = sold_date and _maybe_null(
                    rng,
                    sold_date
                    + timedelta(rng.choice([-1, 0, 5, 6, 30, 31, 60, 90, 120, 121])),
                )
                foreign_keys = {
                    name: rng.choice([1, 1, 2, None])
                    for name in ("outlet_sk", "warehouse_sk", "promo_sk")
                }
                amounts = {
                    name: make_amount("0", "0.10", "0.30", "1.30", "50", "100", "-50")
                    for name in ("list_price", "sales_price", "ext_sales_price")
                }
                sales.append(
                    key
                    | foreign_keys
                    | amounts
                    | {
                        "sold_date": sold_date,
                        "ship_date": ship_date,
                        "customer_sk": _maybe_null(rng, customer_sk, 0.05),
                        "quantity": rng.choice([0, 1, 1, 20, 21, 60, 100, 101, None]),
                        "ext_discount_amt": make_amount("0", "0.70", "1.30"),
                        "net_profit": make_amount("-0.10", "0", "0.10"),
                    }
                )
                if rng.random() < 0.3:
                    returns.append(
                        key
                        | {
                            "order_number": rng.choice(
                                [order_number] * 9 + [-order_number]
                            )
                        }
                        | {
                            name: make_amount("0", "0.10", "0.30")
                            for name in ("return_amt", "refunded_cash", "net_loss")
                        }
                        | {
                            "returned_date": make_date(),
                            "customer_sk": rng.choice([customer_sk] * 4 + [999, None]),
                            "outlet_sk": rng.choice([1, 3, None]),
                            "return_quantity": rng.choice([0, 1, 20, None]),
                        }
                    )
    inventory = [
        {
            "item_sk": item_sk,
            "warehouse_sk": warehouse_sk,
            "inv_date": date(2021, 10, 1) + timedelta(offset),
            "quantity_on_hand": rng.choice([0, 0, 20, 50, 100, 150, 501, None]),
        }
        for item_sk in (*range(1, 60), 244)
        for warehouse_sk in (1, 2)
        for offset in (-1, 0, 14, 15, 44, 45, 46, 60, 61, 75, 76, 92, 93, 130, 160, 161)
        if rng.random() < 0.7
    ]
    return {
        "item_dim": items,
        "channel_sales": sales,
        "channel_returns": returns,
        "inventory": inventory,
    }


def _make_wholesale_tables(rng):
    def choose_or_null(*choices):
        return rng.choice([*choices, None])

    line_items = [
        {
            "l_orderkey": rng.choice([1, rng.randrange(130)]),
            "l_partkey": _maybe_null(rng, rng.randrange(85)),
            "l_suppkey": _maybe_null(rng, rng.randrange(22)),
            "l_quantity": choose_or_null(30.0, 31.0, NAN),
            "l_extendedprice": choose_or_null(0.0, 8.0, 8.0, 64.0, NAN),
            "l_discount": choose_or_null(0.05, 0.25, -0.0, NAN),
            "l_returnflag": choose_or_null("R", "R", "r", "N"),
        }
        for _ in range(700)
    ]
    return {
        "lineitem": line_items + line_items[:50],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": _maybe_null(rng, rng.randrange(42)),
                "o_orderdate": choose_or_null(
                    datetime(1997, 12, 31, 23), datetime(1998, 1, 1)
                ),
            }
            for key in range(120)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_name": choose_or_null(f"c{key}"),
                "c_nationkey": choose_or_null(0, 1, 2, 99),
                "c_mktsegment": choose_or_null("A", "a"),
            }
            for key in range(40)
        ],
        "supplier": [
            {"s_suppkey": key, "s_nationkey": choose_or_null(*range(9))}
            for key in range(20)
        ],
        "part": [
            {
                "p_partkey": key,
                "p_name": choose_or_null("étés", " ab", "x", "", "😀abc"),
                "p_brand": choose_or_null("B1", "B2"),
                "p_type": choose_or_null("PROMO", "SMALL", "ECONOMY", "LARGE", "promo"),
                "p_size": choose_or_null(0, 1, 10, 40, 41),
                "p_retailprice": choose_or_null(899.99, 900.0, 930.0, NAN),
            }
            for key in range(80)
        ],
        "nation": [
            {"n_nationkey": key, "n_name": f"n{key}", "n_regionkey": key % 3}
            for key in range(8)
        ],
        "region": [{"r_regionkey": key, "r_name": f"r{key}"} for key in range(3)],
    }
