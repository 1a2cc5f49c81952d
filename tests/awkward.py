"""Small tables full of edge cases. All names, addresses and broken lines are made up for the tests.

Values are drawn from short lists, so that ties, hot keys and exact limits occur all the time.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from logweir.functions.priority import SEVERITIES
from logweir.sources.datasets import SCHEMAS
from tests.builders import make_arrow_table

HEADER = "10.0.0.1|<13>1 2024-03-01T03:04:05Z h app - - -"
SENDERS = ["10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.3", "999.0.0.4"]
ADDRESSES = [
    "10.0.0.1",
    "10.0.0.1",
    "10.0.0.2",
    "10.1.2.3",
    "010.1.2.200",
    "256.1.1.1",
    "200.0.0.7",
]
USERS = ["ann.lee", "Ann.Lee", "bo", " bo", "zoë", "ZOË", "two words"]
BASE_TIMESTAMPS = [
    datetime(2024, 2, 19),
    datetime(2024, 2, 26),
    datetime(2024, 2, 28),
    datetime(2024, 2, 28, 18),
    datetime(2024, 3, 1, 12),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 10),
    datetime(2024, 3, 11),
]
OFFSET_SECONDS = [
    -601,
    -600,
    -301,
    -300,
    -61,
    -60,
    -1,
    0,
    0,
    0,
    1,
    59,
    60,
    120,
    300,
    301,
    600,
    3600,
    3601,
]
INDICES = [
    "syslog-2024-03-03",
    "syslog-2024-03-04",
    "syslog-2024-03-10",
    "syslog_dmz-2024-02-26",
    "syslogXdmz-2024-02-26",
    "Syslog-2024-02-19",
    "syslog-2024-02-30",
    "syslog",
    "audit-2024-02-19",
    "a/b=c %41*[x]{y}:ü+-2024-02-28",
    "_hidden.1",
    "007",
    "",
]

PAYLOADS = [
    "",
    " ",
    'a="007" b=007 m="two words" c=1. d=.5 e=. f=1.2.3 t=17:33:05',
    'user=alice n=-5 e="" path="/a/b" url="/x?id=7" src-ip=1.2.3.4',
    'a=1 a="x" A=2 b="y" b=3',
    "a=12b=3 c=1=2d=4 e==5 äf=6 g=1,h=2 v6=2001:db8::1",
    'a="1"b="2"c=3 big=9007199254740993 huge=' + "9" * 400,
    'action="Denied" action="Allowed" xaction="Denied"',
    'n=1action="Denied" srcip="10.0.0.1" dstIp=1 USER="bo" User=7',
    'action="Denied " note="action=Denied"',
    "first line\nsecond=2\r\nthird=3\n",
    "tab\there  and   spaces x=1  y=2   z=3 w=4",
    " ".join(f"k{i % 700}={i}" for i in range(900)),
    "w" * 20_000,
    "Disk TIMEOUT; disk timeout. timeouts FAILED GERÄT gerät 172.30.1.60 172.30.1.6",
    "connection reset, Connection -- RESET; reset connection; connection was reset connection",
    "𝒜disk timeout² denied_ denied ann.lee ann.lee. Zoë",
    "[user ann.lee] [port 22] [port 2.2.] [a [b  c ] d] [x] [y ] [z  ] [n 1.5] port=1 q=2",
    "[v 12\n] [w ١٢] [k-k v]",
    '{"a": 1, "a": "x", "s": "1", "t": true, "z": null, "n": {"k": [1, "|2|"], "q": "a\\"b"}, "": -0.5}',
    ' \t{"e": 1.5e3, "u": "\\u00e4\\n\\\\", "p": "|", "w": "1|", "end": "[k v]", "x=1": []}\r\n',
    '{"gone": 1, "gone": null, "type": "json", "s": "true", "o": "{}"}',
    "{}",
    '{"a": 1} trailing [k v]',
    '{"a": 1},{"end": null}',
    '{"a": 1},{"end":null}] ',
    '{"a": 1}{"b": 2}',
    '[{"a": 1}]',
    "{'a': 1}",
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": +1}',
    '{"a": 1.2.3}',
    '{"a": NaN}',
    '{"a": 1,}',
    "{1: 2}",
    '{"a": {1: 2}}',
    '{"a": "cut',
    '{"a": "raw\ttab"}',
    '{"a": "\\q"}',
    '\f{"a": 1}',
]

LINES = [
    None,
    "",
    "   ",
    HEADER,
    HEADER + "é",
    HEADER + "\n",
    " " + HEADER + " a=1",
    "x\n" + HEADER + " a=1",
    *(f"{HEADER} {payload}" for payload in PAYLOADS),
    *(
        f"{HEADER} a=1 b=2".replace(old, new)
        for old, new in [
            ("10.0.0.1|", ""),
            ("10.0.0.1", "::1"),
            ("10.0.0.1", "1000.0.0.1"),
            ("10.0.0.1", "١٠.0.0.1"),
            *(
                ("<13>", f"<{priority}>")
                for priority in ("0", "007", "191", "192", "999", "1000", "")
            ),
            (">1 ", ">2 "),
            *(
                ("2024-03-01", day)
                for day in ("2024-02-29", "2023-02-29", "2024-13-01", "2024-01-00")
            ),
            *(
                ("2024-03-01", day)
                for day in ("1582-10-10", "1969-12-31", "9999-12-31")
            ),
            *(
                ("03:04:05", time)
                for time in ("24:00:00", "23:59:60", "23:60:00", "23:59:59")
            ),
            *(
                ("05Z", f"05{suffix}")
                for suffix in (".1Z", ".123456Z", ".1234567Z", ".Z", "", "z")
            ),
            *(
                ("05Z", f"05{suffix}")
                for suffix in (
                    "+18:00",
                    "-18:00",
                    "+18:01",
                    "+05:60",
                    "-00:00",
                    "+0100",
                )
            ),
            ("2024-03-01T03:04:05Z", "-"),
            *((" h ", host) for host in (" h.example.org ", " hä ", "  h ", " <h>|1 ")),
            ("- - - ", "- - "),
            ("- - - ", "- - -\t"),
            ("- - - ", "- - - ﻿﻿"),
            ("- - - ", '- - [x y="1"] '),
            ("- - - ", '- - [x y="1"]'),
            (
                "- - - ",
                '- - [x][m@1 y="" y="a \\"b\\" [c\\] ] z=\\"1\\"" d="\\\\\\f" n="1\n2"][m@1 k="v"] ',
            ),
            ("- - - ", '- - [a b.c="1"][a.b c="2"] [q r="3"] '),
            ("- - - ", '- - [x y="1" ] '),
            ("- - - ", '- - [x y="' + "\\]" * 9000 + '"] '),
            ("- - - a=1 b=2", '- - [x y="1"]'),
        ]
    ),
    "10.0.0.1|<200>1 2024-13-01T03:04:05Z h app - - -",
    "10.0.0.1|<13>1 2024-13-01T03:04:05Z h app - - -",
    *(
        f"10.0.0.2|<34>{rest}"
        for rest in [
            "Feb  5 17:32:18 gw sshd[42]: port=22",
            "Feb 05 17:32:18 gw.example a/b.c-d:port=22",
            "Feb 29 00:00:00 gw sshd:  two=2",
            "Mar 10 02:30:00 gw no tag here=1",
            "Dec 31 23:59:59 gw sshd[x]: a=1",
            "Dec 31 23:59:59 gw ",
            "Dec 31 23:59:59 gw",
            "Feb 5 17:32:18 gw a: b",
            "Feb 30 17:32:18 gw a: b",
            "Feb  0 17:32:18 gw a: b",
            "FEB  5 17:32:18 gw a: b",
            "Feb  5 24:00:00 gw a: b",
        ]
    ),
    "10.0.0.2|<192>Feb  5 17:32:18 gw a: b",
]
INVALID_UTF8 = [
    b"\xff\xfe",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
    b"\xef\xbf\xbd",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the jobs' input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    records = _records(rng)
    return {
        "broker_records": records,
        "group_commits": _commits(),
        "archive_lines": _generate_archive(rng, records),
        "traffic_flows": _generate_flows(rng),
        "log_entries": _generate_entries(rng),
        "dumped_documents": _generate_document_dump(),
        "subject_requests": [
            (request_id, name, request_type, BASE_TIMESTAMPS[0])
            for request_id, (name, request_type) in enumerate(
                [
                    (name, "inform")
                    for name in (*USERS, "", "  ", None, "nobody", "disk", "\tbo")
                ]
                + [(name, "erase") for name in (" ZOË ", "zoë", "two words", "", None)]
                + [("bo", "Erase")]
            )
        ],
        "senders": [
            ("10.0.0.1", "north", True),
            ("10.0.0.2", None, False),
            ("10.0.0.3", "unknown", None),
            ("10.9.9.9", "south", False),
        ],
        "network_zones": [
            ("10.0.0.0/8", "inside"),
            ("10.1.2.77/25", "low half"),
            ("10.1.2.0/23", "b"),
            ("10.1.2.0/23", "a"),
            ("10.1.2.0/23", "a"),
            ("10.0.0.2/32", "one host"),
            ("10.0.0.1/32", None),
            ("10.0.0.1/33", "too long"),
            ("10.0.0.1/032", "three digits"),
            ("10.0.0.1/32 ", "padded"),
            ("256.0.0.0/8", "no address"),
            ("255.255.255.255/01", "upper half"),
            ("1.2.3.4/0", "everything"),
            (None, "no range"),
        ],
        "index_policies": [
            ("week", "syslog*", 10, 7),
            ("tie", "*-03-0*", 10, 6),
            ("dmz", "syslog_*", 20, 13),
            ("hold", "*audit*", 2**31 - 1, None),
            ("odd", "a/b=c %41*[x]*", -(2**31), 0),
            ("dot", "syslog.2024*", 99, 0),
            ("nameless", "", 1, 0),
        ],
        "access_grants": [
            ("all", "*", None, None),
            ("all", "syslog_*", "Kernel", True),
            ("all", "syslog_*", "Kernel", True),
            ("some", "*%*", None, True),
            ("some", "syslog", "Local4", False),
            ("none", "s\\yslog*", None, True),
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    base_time = (
        BASE_TIMESTAMPS[4] if rng.random() < 0.5 else rng.choice(BASE_TIMESTAMPS)
    )
    return base_time + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _pairs(rng: random.Random) -> dict[str, str | int]:
    event_type = rng.choice(
        ["traffic"] * 6 + ["login", "login", "connect", "config", "intrusion"]
    )
    use_wide_ip_range = rng.random() < 0.5
    pairs = {
        "type": event_type,
        "srcip": (
            f"10.2.0.{rng.randrange(60)}"
            if use_wide_ip_range
            else rng.choice(ADDRESSES)
        ),
        "dstIp": (
            f"10.2.0.{rng.randrange(60)}"
            if rng.random() < 0.3
            else rng.choice(ADDRESSES[:4])
        ),
        "dstPort": rng.choice(
            [
                22,
                22,
                22,
                "22",
                3389,
                1023,
                1024,
                0,
                rng.randrange(99),
                rng.randrange(99),
            ]
        ),
        "action": rng.choice(
            ["Denied", "Denied", "Denied", "Allowed", "Allowed", "denied"]
        ),
        "sentbyte": rng.choice([0, 10, 10, 500, "500"]),
    }
    if event_type in ("login", "config"):
        pairs |= {
            "user": rng.choice(USERS),
            "result": rng.choice(["success", "failure", "failure", "x"]),
        }
    return {key: value for key, value in pairs.items() if rng.random() < 0.93}


def _random_line(
    rng: random.Random, time: datetime, pairs: dict[str, str | int]
) -> str:
    payload = " ".join(f"{key}={json.dumps(value)}" for key, value in pairs.items())
    return f"{rng.choice(SENDERS)}|<{rng.randrange(16)}>1 {time:%Y-%m-%dT%H:%M:%SZ} h app 1 - - {payload}"


def _records(rng: random.Random) -> list[tuple]:
    values = [
        (_random_timestamp(rng), line and line.encode() or line) for line in LINES
    ]
    values += [
        (_random_timestamp(rng), prefix + bad_bytes + b" a=1")
        for bad_bytes in INVALID_UTF8
        for prefix in (b"", HEADER.encode())
    ]
    for _ in range(900):
        time = _random_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice(
                [0, 0, 0.0005, -0.0005, 2, 70, 600, -600, 600.000001, 400_000]
            )
        )
        values.append((time + delay, _random_line(rng, time, _pairs(rng)).encode()))
    offsets = {0: 0, 1: 2**20 - 20, 2: 2**40}
    records = [
        ("syslog", 3, 5, BASE_TIMESTAMPS[0], 0, None, f"{HEADER} old=1".encode())
    ]
    for time, value in values + values[-20:]:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 30 + [2, 7, 3 * 2**20])
        records.append(("syslog", partition, offsets[partition], time, 0, None, value))
    records += [("other", *record[1:5], b"key", record[6]) for record in records[::25]]
    records += records[::9] + records[-1:] * 300
    rng.shuffle(records)
    return records


def _commits() -> list[tuple]:
    early, late = BASE_TIMESTAMPS[:2]
    return [
        ("nightly", "syslog", 0, 2**30, early),
        ("nightly", "syslog", 0, 20, late),
        ("nightly", "syslog", 0, 30, late),
        ("nightly", "syslog", 0, 30, late),
        ("nightly", "syslog", 2, 2**50, late),
        ("nightly", "syslog", 9, 4, late),
        ("nightly", "other", 1, 2**50, late),
        ("indexer", "syslog", 1, 2**20, late),
        ("auditor", "gone", 0, 0, late),
    ]


def _generate_archive(rng: random.Random, records: list[tuple]) -> list[tuple]:
    broker_lines = [
        record[6].decode(errors="replace") for record in records[:60] if record[6]
    ]
    valid_lines = [
        _random_line(rng, _random_timestamp(rng), _pairs(rng)) for _ in range(20)
    ]
    files = {
        "edges.log": LINES,
        "overlap.log": broker_lines + broker_lines[:20] * 2,
        "sound.log": [*valid_lines, "", "junk", None, *valid_lines[:1] * 50],
        "": [None],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_flows(rng: random.Random) -> list[tuple]:
    valid_flow = (
        "10.0.0.1",
        20,
        6,
        datetime(2024, 3, 10, 2, 30, 59, 999_999),
        "fw",
        "gate",
        "0007",
    )
    valid_flow += ("10.0.0.2", 1024, "10.0.0.3", 443, "Denied")
    edge_values_by_field = [
        ["::1", ""],
        [0, 23, 24, -1, 2**31 - 1],
        [0, 7, 8, -1],
        [datetime(1969, 12, 31, 23, 59, 59, 999_500), datetime(2024, 11, 3, 8, 30)],
        ["fw.example", "", "two words", "ü"],
        ["a b", "a/b"],
        ["", 'x" y="1'],
        ["2001:db8::1", "host"],
        [-1, 0],
        ["fe80::1", ""],
        [70_000],
        ["Denied!", "half open", "line\nbreak"],
    ]
    flows = [valid_flow]
    for index, values in enumerate(edge_values_by_field):
        flows += [
            (*valid_flow[:index], value, *valid_flow[index + 1 :])
            for value in (None, *values)
        ]
    flows_with_ids = [
        (flow_id, *flow) for flow_id, flow in enumerate([valid_flow, *flows])
    ]
    return flows_with_ids + rng.sample(flows_with_ids, 5)


def _generate_entries(rng: random.Random) -> list[tuple]:
    def make_prop(value: str | float | None) -> dict:
        return {
            "text": str(value),
            "num": None if isinstance(value, str) else float(value),
        }

    edge_case_properties = [
        {},
        {
            "srcip": None,
            "user": None,
            "a": None,
            "dstPort": {"text": None, "num": 22.0},
            "": make_prop(""),
        },
        {
            "IP": make_prop("x"),
            "dstip": make_prop("y"),
            "User": make_prop("z"),
            "a0": make_prop(1),
            "a": make_prop('q"'),
        },
        {
            "srcport": make_prop(2**31),
            "dstPort": make_prop(-(2**31)),
            "eventtime": make_prop(2**63),
            "logid": make_prop(7),
        },
        {
            "srcport": make_prop(1.5),
            "eventtime": make_prop(1712165585007),
            "duration": make_prop(float("inf")),
        },
        {
            "srcip": make_prop(1),
            "sentbyte": make_prop(float("nan")),
            "dstPort": make_prop(float("inf")),
        },
    ]
    events = [
        (_random_timestamp(rng), line, rng.choice(edge_case_properties))
        for line in LINES * 2
    ]
    for _ in range(1200):
        time, pairs = _random_timestamp(rng), _pairs(rng)
        events.append(
            (
                time,
                _random_line(rng, time, pairs),
                {key: make_prop(value) for key, value in pairs.items()},
            )
        )
    events += events[-1:] * 200
    for hop in range(40):
        session = {
            "action": "Allowed",
            "dstPort": 22,
            "srcip": f"c{hop * 7 % 41}",
            "dstIp": f"c{(hop + 1) * 7 % 41}",
        }
        session |= {"type": "intrusion"} if hop == 30 else {}
        events.append(
            (
                BASE_TIMESTAMPS[2] + timedelta(seconds=hop // 2),
                None,
                {k: make_prop(v) for k, v in session.items()},
            )
        )
    for port in [*range(9), "9", 8, *range(100, 110)]:
        probe = {
            "srcip": "10.3.0.1",
            "dstIp": f"10.3.1.{len(str(port))}",
            "dstPort": port,
        }
        events.append(
            (
                BASE_TIMESTAMPS[3],
                None,
                {key: make_prop(value) for key, value in probe.items()},
            )
        )
    rng.shuffle(events)

    def maybe_perturb_timestamp(time: datetime) -> datetime | None:
        edge_case_times = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 500),
            time + timedelta(hours=8, microseconds=999_999),
        ]
        return rng.choice(edge_case_times) if rng.random() < 0.03 else time

    return [
        (
            index * 3 - 50,
            rng.choice(INDICES),
            rng.choice(SENDERS),
            rng.choice(["Kernel", "Local4"]),
            rng.choice([*SEVERITIES, "debug"]),
            list(properties.items()),
            message,
            maybe_perturb_timestamp(time),
            rng.choice(["h", "H", "ｈ", "😀", None]),
            rng.choice(["app", "App", f"rare{rng.randrange(60)}", None]),
            rng.choice(["-", "1", None]),
            None,
        )
        for index, (time, message, properties) in enumerate(events)
    ]


def _generate_document_dump() -> list[tuple]:
    valid_doc = {
        "sourceIp": "10.0.0.1",
        "facility": "Kernel",
        "severity": "Debug",
        "properties": {
            "n": 1.5,
            "s": "7",
            "b": True,
            "z": None,
            "o": {"n": 1},
            "l": ["x"],
        },
        "message": 'a "quoted" | line\n',
        "timestamp": "2024-03-01T03:04:05.678Z",
        "hostName": "h",
        "appName": "",
        "procId": "12",
        "msgId": "-",
    }
    overrides = [
        {},
        {"extra": 1},
        {"properties": {}},
        {"properties": "{}"},
        {"properties": []},
    ]
    overrides += [{field: bad_value} for field in valid_doc for bad_value in (None, 12)]
    overrides += [
        {"timestamp": time}
        for time in (
            "2024-03-01T03:04:05Z",
            "2024-02-30T03:04:05Z",
            "2024-03-01T03:04:05.6Z",
            "2024-03-01T03:04:05+00:00",
            "2024-03-01T03:04:05Z\n",
        )
    ]
    valid_json = json.dumps(valid_doc)
    json_docs = [json.dumps(valid_doc | override) for override in overrides]
    json_docs += [
        None,
        "",
        "null",
        "[]",
        valid_json[:-1],
        valid_json + " x",
        f" {valid_json}\n",
        f"[{valid_json}]",
    ]
    json_docs += [
        valid_json.replace("sourceIp", "sourceip"),
        valid_json.replace('"s": "7"', '"n": "7"'),
    ]
    json_docs += [
        f'{valid_json[:-1]}, "severity": {severity}}}'
        for severity in ('"Alert"', "null")
    ]
    rows = [
        (f"key{i}", INDICES[i % len(INDICES)], doc) for i, doc in enumerate(json_docs)
    ]
    return rows + rows[::4]
