"""Synthetic labelled sentences for training the PII tagger when no annotated data is available.

All values are randomly generated, not real personal data. They are embedded in filler text
alongside hard negatives such as dates, version strings and order numbers.
"""

import random
import re
import string
from collections.abc import Iterator

# In a template, each symbol expands to a random character; a ``{n}`` suffix generates n of them.
ALPHABETS = {
    "#": string.digits,
    "!": "123456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "?": "..--//::(())[]='\",",
}

# Maps each entity kind to its context prefixes and value templates.
ENTITIES = {
    "email": (
        ["", "", "Email: ", "write to ", "contact ", "mailto:"],
        [
            "<word>@<word>.<tld>",
            "<word>.<word>@<word>.<tld>",
            "<word>.##@<word>#.<word>.<tld>",
            "<word>##@<word>-<word>.<tld>",
            "<word>@<word>.<word>.<tld>",
            "<word> [at] <word> [dot] <tld>",
            "<word>(at)<word>.<tld>",
            "<word>.<word>[at]<word>.<tld>",
        ],
    ),
    "ip": (
        ["", "", "IP ", "from ", "host "],
        ["<byte>.<byte>.<byte>.<byte>", "200#:db#" + ":~{4}" * 6, "fe80::~{4}:~{4}"],
    ),
    "card": (
        ["", "", "card ", "Visa ", "pay with "],
        ["!#{15}", "!### #### #### ####", "!###-####-####-####", "3### #{6} #{5}"],
    ),
    "phone": (
        ["", "", "call ", "Tel: ", "phone ", "fax "],
        [
            "+! (###) ###-####",
            "+!# ### #{7}",
            "+!# ## #### ####",
            "(!##) ###-####",
            "!##-###-####",
            "!##.###.####",
            "0! ## ## ## ##",
            "0!## ### ####",
        ],
    ),
    "secret": (
        [
            'token = "',
            "api_key=",
            "secret: ",
            "password=",
            "passwd = '",
            "Bearer ",
            'key: "',
        ],
        ["~{39}#", "#~{17}", "~{63}#", "sk_*{23}#", "^{12}#^{7}", "*{31}#"],
    ),
    "ssn": (["", "SSN ", "social security number "], ["!##-##-####"]),
    "iban": (
        ["", "IBAN ", "account "],
        [
            "^^## #### #### #### #### ##",
            "^^## ^{4} #### #### #### ##",
            "^^## #### #### #### ####",
        ],
    ),
    "name": (
        ["Mr. ", "Mrs. ", "Ms ", "Dr. ", "Prof. ", "Mr ", "Dr ", "my name is "],
        [
            "<Name>",
            "<Name> <Name>",
            "<Name> <Name>",
            "<Name> <Name>-<Name>",
            "<Name> ^. <Name>",
        ],
    ),
}

# Context prefixes and templates for values that resemble PII but are not.
HARD_NEGATIVES = [
    (
        ["", "in ", "about ", "page "],
        ["#", "!#", "!##", "19##", "20##", "!#{4}", "!#{5}", "!#{7}"],
    ),
    (
        ["", "on ", "at "],
        ["20##-0#-##", "##/##/20##", "##.##.20##", "##:##", "##:##:##", "1#{12}"],
    ),
    (
        ["", "Version ", "v", "section "],
        ["#.#", "#.##", "#.#.#", "#.##.#", "#.#.####.###"],
    ),
    (
        ["", "$", "total ", "+"],
        ["!#.##", "!,###", "!#,###,###", "!## ### ###", "!#%", "!#{8}"],
    ),
    (
        ["", "pages ", "from "],
        ["19##-20##", "!##-!##", "(19##)", "## ## ## ##", "20## 20## 20##"],
    ),
    (
        ["order ", "invoice ", "tracking ", "serial "],
        ["!#{15}", "!#{9}", "!##-#{7}", "^^#{9}"],
    ),
    (["", "ISBN "], ["978-#-###-#{5}-#", "978#{10}"]),
    (
        ["", "commit ", "sha1 ", "checksum: ", "md5 "],
        ["~{39}#", "#~{31}", "#~{15}", "~{6}#"],
    ),
    (
        ["", "model ", "follow "],
        ["^##", "<word>#", "@<word>", "<word>-##", "<word> @ <word>"],
    ),
    (["", "id "], ["#~{7}-~{4}-4~{3}-~{4}-~{12}", "https://<word>.<tld>/<word>/#{6}"]),
    (
        ["", "[", "in "],
        ["!#, !#, !#, !#, !#", "!##, !##, !###", "!###, !###, !###, !###"],
    ),
    (
        ["", "| "],
        ["#.#.#  #.#.#  20##", "#.#.#  #.#  19##-20##", "!#  !#  #  !# !##", "#.#{16}"],
    ),
    (
        ["", "(", "see "],
        ["<word>?<word>#?<word>??<word>", "<word>##?<word>?<word>?<word>.<word>"],
    ),
    (
        ["", "(", "see "],
        ["http://<word>.<tld>/##.####/<word>.#{7}", "<word>.<word>#.<word>.<tld>"],
    ),
]

_FIELD = re.compile(r"<(\w+)>|([#!~^*?])(?:\{(\d+)\})?")
_SYLLABLES = [
    onset + vowel
    for onset in ("", *"bdfghklmnprstvz", "st", "ch")
    for vowel in "aeiouéü"
]
_SEPARATORS = [" "] * 12 + [
    ", ",
    ", ",
    ". ",
    ".\n",
    "\n",
    "; ",
    ": ",
    " | ",
    " - ",
    "! ",
]

Example = tuple[str, list[tuple[str, int, int]]]


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield ``count`` sentences, each with its ``(kind, start, end)`` entity labels."""
    rng = random.Random(seed)
    for _ in range(count):
        text, entities = "", []
        for _ in range(rng.randint(1, 2)):
            text += _generate_filler_text(rng)
            kind = rng.choice([*ENTITIES]) if rng.random() < 0.5 else None
            prefixes, templates = ENTITIES[kind] if kind else rng.choice(HARD_NEGATIVES)
            text += (prefix := rng.choice(prefixes))
            value = _FIELD.sub(
                lambda placeholder: _fill_placeholder(placeholder, rng),
                rng.choice(templates),
            )
            if kind:
                entities.append((kind, len(text), len(text) + len(value)))
            noise = rng.choice("!?*#%&$") * rng.choice([2, 3, *[0] * 30])
            text += value + (prefix[-1] if prefix.endswith(("'", '"')) else "") + noise
            text += rng.choice(_SEPARATORS)
        yield text + _generate_filler_text(rng), entities


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _generate_filler_text(rng: random.Random) -> str:
    """Generate a few random words. The first is lowercase so it cannot extend a preceding name."""
    num_words = rng.choice([0, 1, 1, 2, 2, 3, 5, 9])
    case_fns = [
        str.lower,
        *rng.choices([str.lower, str.title, str.upper], [9, 4, 1], k=num_words),
    ]
    return "".join(
        case_fn(_word(rng)) + rng.choice(_SEPARATORS)
        for case_fn in case_fns[:num_words]
    )


def _fill_placeholder(placeholder: re.Match, rng: random.Random) -> str:
    name, symbol, repeats = placeholder.groups()
    match name:
        case "word":
            return _word(rng)
        case "Name":
            return (_word(rng) + rng.choice("nrs")).title()
        case "tld":
            return rng.choice(["example", "test", "invalid"])
        case "byte":
            return str(rng.choice([rng.randrange(256), rng.randrange(20)]))
    return "".join(rng.choices(ALPHABETS[symbol], k=int(repeats or 1)))
