"""Synthetic training examples for bootstrapping a PII tagger when no labelled data is available.

Examples consist of random words around values generated from the templates below. In a template,
``#`` is a digit, ``^`` an uppercase letter, ``~`` a lowercase letter, ``&`` a hex digit, ``!`` an
uppercase letter or digit, ``?`` a punctuation mark, ``*`` a word, ``$`` a capitalized word and
``%`` an uppercase word. Braces delimit the span; text outside them is context.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_local_df

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Templates for PII and credentials, by kind.
FORMATS = {
    "email": (
        "{*@*.~~~}",
        "{*.*@*.~~~}",
        "{*.##@*#.*.~~~}",
        "{* [at] * [dot] ~~~}",
        "{*(at)*(dot)~~~}",
        "{*.* [at] *.~~~}",
    ),
    "phone": (
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "tel: {#### ######}",
        "phone: {### ### ####}",
        "call {###-####}",
    ),
    "national_id": ("{###-##-####}", "SSN: {#########}", "passport number {^########}"),
    "account": ("IBAN {^^## #### #### #### #### ##}", "account number {##########}"),
    "name": (
        "Mr. {$ $}",
        "Mrs. {$ $}",
        "Ms. {$ $}",
        "Dr. {$ $}",
        "Dr. {$}",
        "Mr. {$}",
        "Dear {$ $},",
        "my name is {$ $}",
        "Name: {$ $}",
    ),
    "address": ("{### $ Street}", "{## $ Road}", "{#### $ Avenue}", "{## $ $ Lane}"),
    "birth_date": ("born on {####-##-##}", "date of birth: {##/##/####}"),
    "secret": (
        "password={" + "&" * 16 + "}",
        "password: {$##*}",
        "secret={" + "&" * 24 + "}",
        'token = "{' + "&" * 40 + '}"',
        'api_key: "{' + "&" * 32 + '}"',
        "{AKIA" + "!" * 16 + "}",
    ),
}

# Non-PII text that resembles the above. Long runs teach the tagger that repetition is not a signal.
HARD_NEGATIVE_FORMATS = (
    "$",
    "$ $",
    "$ $ $ $",
    "^~ ^~ ^~ ^~",
    "^~. $",
    "^~~. $ $",
    "^. $",
    "*. $ $",
    "is $ $",
    "%",
    "% % % %",
    "%?? %?? %?",
    "$$ *$ %-* $'~ *_*",
    "$.~~~",
    "^^ ^^-^^ #.#",
    "(c) #### $",
    "version #.#.#",
    "Version #.#",
    "#",
    "### $",
    "## $ $",
    "in ####",
    "(####)",
    "####-##-##",
    "##/##/####",
    "##:##",
    "#,###.##",
    "### ### ###",
    "order ########",
    "pages ###-###",
    "# + ## = ##",
    "*=*",
    "*=###",
    '* = "*"',
    "password *",
    "token *",
    "name *",
    "at *",
    "[*]",
    "*-*",
    "*.~~~",
    "https://*.~~~/*/###",
    "commit " + "&" * 40,
    "^^#",
    "*??? *???",
    "? * ? *",
    *(" ".join([token] * 40) for token in ("$", "^~", "~~", "at", "Is", "*.~~~", "?")),
    *(" ".join(["#" * digits] * 40) for digits in (1, 2, 3, 4)),
)

_WORD_LENGTHS = (*range(1, 21), *range(2, 9), *range(2, 9), 2, 3)
_SYMBOLS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": "0123456789abcdef",
    "!": string.ascii_uppercase + string.digits,
    "?": string.punctuation.replace("{", "").replace("}", ""),
}


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``n_rows`` examples, half with one span, plus 10% extra repeated-word negatives."""
    rng = random.Random(seed)
    positives = [
        (kind, template)
        for kind, templates in FORMATS.items()
        for template in templates
    ]
    examples = []
    for i in range(n_rows):
        negative = (None, HARD_NEGATIVE_FORMATS[i // 2 % len(HARD_NEGATIVE_FORMATS)])
        kind, template = positives[i // 2 % len(positives)] if i % 2 else negative
        punctuated = template + rng.choice(["", "", ".", ","])
        line = " ".join([*_generate_filler(rng), punctuated, *_generate_filler(rng)])
        text = "".join(_sample_symbol(symbol, rng) for symbol in line)
        spans = (
            [{"kind": kind, "start": text.find("{"), "end": text.find("}") - 1}]
            if kind
            else []
        )
        examples.append((text.replace("{", "").replace("}", ""), spans))
    words = [
        word
        for text, _ in examples
        for word in text.split()
        if word.strip(".").isalpha()
    ]
    for word in rng.choices(words, k=n_rows // 10):
        repeated_words = [rng.choice([word, word.capitalize()])] * rng.randint(2, 12)
        examples.append((" ".join(repeated_words), []))
    return create_local_df(spark, examples, SCHEMA)


def _generate_filler(rng: random.Random) -> list[str]:
    return rng.choices(["*", "*,", "*. $ *", "%"], [12, 2, 2, 1], k=rng.randrange(4))


def _sample_symbol(symbol: str, rng: random.Random) -> str:
    if symbol in "*$%":
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.choice(_WORD_LENGTHS)))
        return {"*": word, "$": word.capitalize(), "%": word.upper()}[symbol]
    return rng.choice(_SYMBOLS.get(symbol, symbol))
