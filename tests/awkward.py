"""A small edge-case dataset with ties, boundary values, hot keys and malformed records.

All values, including the deliberately corrupted text, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.support import START, make_message, make_page, write_dataset

IDS = [
    *("hot",) * 12,
    *(
        "Hot",
        "hot ",
        "",
        "été",
        "😀",
        "～",
        "x" * 255,
        "x" * 255 + "  ",
        "x" * 256,
        None,
    ),
    *(f"v{i}" for i in range(12)),
]
CHANNELS = [*("c0",) * 10, *(f"c{i}" for i in range(1, 6)), "C0", None]
NAMES = [
    *("Name",) * 12,
    "name",
    "Other",
    "",
    None,
    "é" * 255,
    "😀" * 255 + " ",
    "n" * 256,
]
TITLES = [
    *("Plain",) * 8,
    "plain",
    "#Été #été #ete#x_1",
    "a:b",
    "a",
    '"quoted":',
    "",
    None,
]
DESCRIPTIONS = [*("words",) * 8, "b", "line\n#Two\t\\ ## #日本語!", "'; --", "", None]
COUNTS = [
    0,
    -1,
    9_999,
    10_000,
    10_000,
    20_000,
    49_999,
    1_000_000,
    5_000_000_000,
    2**53 + 1,
    None,
]
COUNTER_TEXTS = [
    " 12 ",
    "12.9",
    "-.5",
    "+7",
    "1e3",
    "1,000",
    "",
    str(2**63),
    77,
    True,
    [1],
]
TIME_TEXTS = [
    "2025-03-29T00:00:00Z",
    "2025-03-30T03:30:00",
    "2025-03-30T05:30:00+02:00",
    "2025-03-30T02:30:00.000123Z",
    "2025-03-29",
    "2025-02-30T00:00:00Z",
    "2025",
    "soon",
    None,
]
TIMES = [
    datetime(2025, 3, 29),
    datetime(2025, 3, 30, 0, 59, 59, 999999),
    datetime(2025, 3, 30, 1),
    datetime(2025, 3, 30, 3, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    None,
]
TAGS = [
    ["a", "B", " b ", "", "é", "e"],
    ["a", "b", 7, None, ["c"], "7"],
    [f"t{i}" for i in range(11)],
    [f"t{i}" for i in range(5, 14)],
    ["alone"],
    [],
    '["a", "b"]',
    None,
]
BAD_VALUES = [
    None,
    b"",
    b" \n",
    b"{}",
    b"null",
    b"42",
    b"\x8b\xff",
    b'[{"id":"v1"}]',
    b'{"id":"v1","snippet":{"title":"cut',
    b'{"id":"v1"} trailing',
    b'{"id":"v1"},{"id":"v2"}',
    b"{'id':'v1'}",
    b'{"ID":"v1"}',
    b'{"id":"v1","snippet":"text"}',
    b'{"id":"v1","statistics":[]}',
    b'{"id":"v2","snippet":null,"extra":1.5}',
    b'{"id":"v3","say \\" hi":"12","snippet":{" ":"{}","flag":"true"}}',
    b'{"id":7,"snippet":{"title":"bad \xff byte"}}',
]
BAD_ITEMS = [None, 5, "text", '{"id":"v1"}', [], {}, {"id": "v1", "snippet": "text"}]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "{}",
    '{"items":null}',
    '{"items":{}}',
    '{"items":[{"id"',
]


class _DatasetGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def instant(self, days=(0, 0, 0, 2, 3, 5)):
        """Return a quarter-hour timestamp near midnight, with up to two microseconds of jitter."""
        return START + timedelta(
            days=self.pick(days),
            minutes=15 * self.random.randint(-10, 10),
            microseconds=self.pick([0, 0, 0, 1, 2, -1]),
        )

    def row(self):
        return {
            "id": self.pick(IDS),
            "kind": self.pick(["video", "video", "short", None]),
            "etag": self.pick(["e1", "e1", "e2", "", None]),
            "publishedAt": self.pick(TIMES),
            "channelId": self.pick(CHANNELS),
            "title": self.pick(TITLES),
            "description": self.pick(DESCRIPTIONS),
            "channelTitle": self.pick(NAMES),
            **{
                name: self.pick(COUNTS)
                for name in ("viewCount", "likeCount", "commentCount")
            },
        }

    def video(self):
        row = self.row()
        snippet = {
            key: row[key]
            for key in ("channelId", "title", "description", "channelTitle")
        }
        snippet["publishedAt"], snippet["tags"] = self.pick(TIME_TEXTS), self.pick(TAGS)
        snippet["categoryId"] = self.pick(["1", "2", "3", "4", 1, None])
        statistics = {
            name: (
                self.pick(COUNTER_TEXTS + [None])
                if row[name] is None
                else str(row[name])
            )
            for name in ("viewCount", "likeCount", "commentCount")
        }
        top_level = {key: row[key] for key in ("kind", "etag", "id")}
        return {**top_level, "snippet": snippet, "statistics": statistics}

    def log(self):
        for partition, offset, count in (
            (0, 0, 400),
            (3, 2**33, 150),
            (4, 90, 50),
            (9, 7, 1),
        ):
            for _ in range(count):
                value = (
                    self.pick(BAD_VALUES)
                    if self.random.random() < 0.15
                    else self.video()
                )
                timestamp = self.instant()
                for _ in range(self.pick([1, 1, 1, 1, 2])):
                    yield make_message(offset, value, partition=partition) | {
                        "timestamp": timestamp
                    }
                    offset += self.pick([1, 1, 1, 1, 2, 40])

    def pages(self):
        for page_id in range(1, 160):
            items = [
                self.pick(BAD_ITEMS) if self.random.random() < 0.1 else self.video()
                for _ in range(self.pick([0, 1, 1, 3, 5, 13]))
            ]
            page = make_page(
                page_id,
                self.pick(BAD_BODIES) if self.random.random() < 0.15 else items,
                status=self.pick([*(200,) * 12, 399, 400, None]),
                region=self.pick(["FR", "FR", "FR", "fr", "DE", "NA", "JP", "01", ""]),
                chart_id=self.pick([1, 1, 1, 2, 3, page_id]),
            )
            yield from [page | {"fetched_at": self.instant()}] * self.pick([1, 1, 1, 3])

    def records(self):
        for record_id in range(1, 700):
            observed_at = self.instant(days=(-12, -11, -9, 0, 0, 1, 2, 5))
            record = {"record_id": record_id, "observed_at": observed_at, **self.row()}
            yield from [record] * self.pick([1, 1, 1, 3])
        yield {"record_id": 700, "observed_at": START + timedelta(days=7)}

    def store(self):
        """Yield rows for some of the ids, plus a channel graph with a chain, cycle and two hubs."""
        for video_id in ("hot", "", "😀", "x" * 255, "v1", "v2", "v3"):
            yield self.row() | {"id": video_id, "channelTitle": self.pick(NAMES[:-2])}
        links = {f"k{i}": [f"k{i + 1}", "nobody"] for i in range(24)}
        links |= {"a": ["b", "a"], "b": ["a", "a"], "fan": [f"s{i}" for i in range(8)]}
        links |= {f"s{i}": ["star"] for i in range(8)} | {"star": [], None: ["a"]}
        for i, (channel, targets) in enumerate([*links.items(), *[("star", [])] * 6]):
            description = " ".join(
                f"https://video.example/channel/{target}." for target in targets
            )
            overrides = {
                "id": f"own{i}",
                "channelId": channel,
                "description": description,
            }
            yield self.row() | overrides | {"channelTitle": self.pick(NAMES[:-2])}


def write_edge_case_dataset(folder, seed=1):
    generator = _DatasetGenerator(seed)
    categories = {"1": "Music", "2": "Music", "3": "unknown", "5": "Unused"}
    return write_dataset(
        folder,
        video_log=generator.log(),
        chart_pages=generator.pages(),
        video_records=generator.records(),
        video_store=generator.store(),
        video_store_large=generator.store(),
        video_categories=[
            {"category_id": key, "category_name": categories[key]} for key in categories
        ],
    )
