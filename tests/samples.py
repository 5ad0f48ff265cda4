"""Edge-case test values. All samples, including the malformed ones, are synthetic."""

import random

NUMBER_SAMPLES = [
    *[
        "12",
        " 12 ",
        "\t12\n",
        "\x0012",
        "12\x7f",
        "12\xa0",
        "+012",
        "-0",
        "12.",
        "12.9",
        "-12.9",
    ],
    *[
        ".5",
        "-.005",
        "12.0000000000",
        "1.005",
        "-1.005",
        "999.994",
        "999.995",
        "99.995",
        "9.5",
    ],
    *[
        "1e2",
        "1.25E-1",
        "5e-3",
        "4.9e-3",
        "0e50",
        "0.0e999999",
        "1e999",
        "-1e999",
        "1e-999",
    ],
    *[
        "1e-99999999",
        "1e99999999",
        "1e2147483647",
        "1e-99999999999",
        "1e",
        "e1",
        "1e+",
        "1e1.5",
    ],
    *["32767", "32768", "-32768.9", "2147483647", "2147483648", "-2147483649"],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.9",
        "9007199254740993",
    ],
    *["9999999999.994", "9999999999.995", "9" * 38, "9" * 39],
    *["0" * 60 + "7", "0." + "0" * 60 + "1"],
    *["1.004" + "9" * 50, "0." + "0" * 60 + "15e62", "1" + "0" * 60 + "e-59"],
    *[
        "1.5d",
        "1f",
        "1e3F",
        "1dd",
        "NaN",
        "nan",
        " inf",
        "+INF",
        "-Infinity",
        "infinit",
    ],
    *["", " ", "-", "+", "1,200", "7 000", "9.1.2", "0x1F"],
    *["$3", "(3)", "--1", "1-", "1_0", "NULL"],
]

TIMESTAMP_SAMPLES = [
    *[
        "2024",
        "2024-3",
        "2024-03-7",
        " 2024-03-17\t",
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024-11-03 01:30",
        "2024-11-03T06:30:00Z",
        "2024-1-2 3:4:5",
    ],
    *[
        "2024-01-02 03:04:05.123456789",
        "2024-01-02T03:04:05.5+02:00",
        "2024-12-31 23:30:00-05:30",
    ],
    *[
        "1969-12-31 23:59:59.9999999Z",
        "1900-01-01 00:00:00+01:00",
        "9999-12-31 23:59:59-01:00",
    ],
    *[
        "2024-01-02 24:00:00",
        "2024-01-02 03:60",
        "2024-01-02 03:04:60",
        "2024-01-02 03:04Z",
    ],
    *[
        "2024-01-02T",
        "2024-01-02 junk",
        "2024-01-02junk",
        "2024-01-02  03:04",
        "2024-01 03:04",
    ],
    *[
        "2024-01-02 03:04:05 PM",
        "2024-01-02t03:04",
        "2024-",
        "2024-01-",
        "0000-01-01",
        "24-01-02",
    ],
    *[
        "17-MAR-24",
        "03/17/2024",
        "17.03.2024",
        "20240317",
        "now",
        "epoch",
        "2024-01-02 \n x",
    ],
]

BOOLEAN_SAMPLES = [
    *["true", "T", " yes\x7f", "Y", "1", "FALSE", "f", "No", "\x01n", "0"],
    *["2", "on", "1.0", "ye"],
]

HEX_AND_JSON_SAMPLES = [
    *["00ff", "A1b2", "0g", " 00", "00\n", "é0"],
    *[
        "[]",
        ' ["a", null, ""]\n',
        r'["é\n\"", "📦"]',
        '["a"] x',
        '["a"],["b"]',
        '["a"]]',
    ],
    *['["a",]', "['a']", '["a"', "null", '"a"', '{"a": "b"}', '["a\tb"]', '["a"],0]'],
]

TEXT_FRAGMENTS = [
    "a",
    "Z",
    " ",
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "\\N",
    "NULL",
    "#",
    "\0",
    "\t",
]
TEXT_FRAGMENTS += ["é", "é", "📦", "'", " ", "\x85"]


def random_numbers(count, seed=1):
    rng = random.Random(seed)
    fragments = [
        "0",
        "1",
        "4",
        "5",
        "9",
        "99",
        "999",
        "00",
        ".",
        ".",
        "-",
        "e",
        "e-",
        " ",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(count)]


def random_texts(count, seed=1):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5))) for _ in range(count)
    ]


ALL_SAMPLES = list(
    dict.fromkeys(
        [
            None,
            *NUMBER_SAMPLES,
            *TIMESTAMP_SAMPLES,
            *BOOLEAN_SAMPLES,
            *HEX_AND_JSON_SAMPLES,
        ]
    )
)
