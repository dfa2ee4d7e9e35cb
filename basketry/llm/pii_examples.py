"""A small synthetic training set for the PII tagger, for use until real annotations exist.

All names, numbers and keys are generated from templates with a fixed seed.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

OUTSIDE_TAG = "none"

# The character set sampled for each template placeholder. All other characters are literals.
_PLACEHOLDERS = {
    "9": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "¤": "0123456789abcdef",
    "§": string.ascii_uppercase + "234567",
    "¶": string.ascii_letters + string.digits,
}

# (preceding words, value template) pairs for each PII kind.
_PII_TEMPLATES = {
    "email": [
        ("", "~~~~~ [at] ~~~~~~~ [dot] ~~~"),
        ("", "~~~~.~~~~(at)~~~~~~.~~~"),
    ],
    "phone": [
        ("", "(999) 999-9999"),
        ("", "999-999-9999"),
        ("", "999.999.9999"),
        ("call", "999-9999"),
        ("phone:", "9999 999999"),
        ("Tel.", "999 99999999"),
    ],
    "ssn": [("", "999-99-9999"), ("SSN", "999999999"), ("ssn:", "999-99-9999")],
    "secret": [
        ("", "password=" + "¤" * 18),
        ("", "password=" + "¶" * 10),
        ("", "api_key=" + "¶" * 32),
        ("", "secret=" + "¶" * 24),
        ("", "token=" + "¤" * 32),
        ("", "AKIA" + "§" * 16),
        ("", "AKIA" + "^" * 16),
        ("", "ghp_" + "¶" * 36),
        ("password:", "¶" * 9 + "9"),
        ("Bearer", "¶" * 40),
        ("token =", '"' + "¤" * 40 + '"'),
        ("secret =", '"' + "¶" * 24 + '"'),
    ],
    "name": [
        (title, template)
        for title in ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.")
        for template in ("^~~~~~", "^~~~ ^~~~~~~")
    ],
}

# Templates for ordinary prose and for hard negatives (non-PII text that resembles PII).
_PROSE_TEMPLATES = [
    "~~~",
    "~~~~~",
    "~",
    "~~",
    "~~~~~~~~",
    "~~~~,",
    "~~~~. ^~~~~",
    "~~~. ^~~. ^~~~,",
]
_HARD_NEGATIVE_TEMPLATES = [
    *(
        "9999",
        "99",
        "9.9.",
        "9.",
        "99%",
        "$99.99",
        "9,999,999",
        "(9999)",
        "(999)",
        "#9999",
        "[9]",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99:99",
        "9999-9999",
        "999-9999",
        "v9.9.9",
        "+9 999",
        "999 999",
    ),
    *("999.999.999.999", "999999999", "9" * 16, "9999 9999 9999 9999"),
    *("^9", "~~~9", "¤" * 40, "¤" * 7, "~" * 20, "^" + "~" * 19, "~" * 18 + "."),
    *("^~~~ ^~~~~~", "^~~~~ ^~~~~~ ^~~~~,", "^^^", "^^ ^^-^^", "^" * 20),
    *(
        "^^^^!! ^^^,!!",
        "^" * 18 + "!!",
        "~~~### ~~~~$$$",
        "~~~&&& ~~.*** ~~~%%%",
        "~~~ | ~~~~ |",
    ),
    *('"~~~~"', '~~~~ = "~~~~~"', "~ = 99", "~~~~=99", "(~~~~)", "~~~~'~", "~~~-~~~~"),
    *("@~~~~~", "https://~~~~~.~~~/~~~~"),
    *("password", "the secret", "a token", "call", "phone", "key", "at", "dot"),
]


def _fill_template(template: str, rng: random.Random) -> list[str]:
    return "".join(
        rng.choice(_PLACEHOLDERS.get(char, char)) for char in template
    ).split()


def generate_example_lines(
    n_lines: int = 800, seed: int = 0
) -> list[dict[str, list[str]]]:
    """Lines as ``words`` and ``tags``. Half hold one item of personal data among made-up prose."""
    rng = random.Random(seed)
    pii_templates = [
        (kind, *variant)
        for kind, variants in _PII_TEMPLATES.items()
        for variant in variants
    ]

    def generate_prose() -> list[str]:
        template_lists = (
            _HARD_NEGATIVE_TEMPLATES if rng.random() < 0.4 else _PROSE_TEMPLATES
            for _ in range(rng.randrange(5))
        )
        return _fill_template(" ".join(map(rng.choice, template_lists)), rng)

    lines = []
    for i in range(n_lines):
        kind, prefix, template = (
            pii_templates[i // 2 % len(pii_templates)]
            if i % 2
            else (OUTSIDE_TAG, "", "^~~~")
        )
        before = generate_prose() + prefix.split()
        value = _fill_template(template, rng)
        after = generate_prose()
        value[-1] += rng.choice(["", "", ",", "."])
        tags = (
            [OUTSIDE_TAG] * len(before)
            + [kind] * len(value)
            + [OUTSIDE_TAG] * len(after)
        )
        lines.append({"words": before + value + after, "tags": tags})
    return lines


def create_examples_df(spark: SparkSession) -> DataFrame:
    """Return the output of :func:`generate_example_lines` as a DataFrame."""
    return spark.createDataFrame(pa.Table.from_pylist(generate_example_lines()))
