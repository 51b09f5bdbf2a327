"""A small labelled table of made-up sentences, from which the model of personal data learns.

People write addresses and numbers so that fixed formats miss them: ``jo at
site dot example``, ``(017) 555-0134``. The sentences hold such forms beside
the usual ones, and numbers that are no personal data. No name, address or
number in them is real.
"""

from __future__ import annotations

import random
import re

from enrichkit.llm.personal_data import KINDS

#: Forms per kind: A is an invented name or host, Z an ending such as org, N a number up to 255, 9 any digit, L a card number's check digit.
FORMS = {
    "email": ["A@A.Z", "A.A@A.Z", "A at A dot Z", "A (at) A (dot) Z", "A [at] A [dot] Z", "A dot A at A dot Z", "A AT A DOT Z", "A@A dot Z", "A at A.Z", "A99 at A dot Z"],
    "ip": ["N.N.N.N", "N dot N dot N dot N", "N [dot] N [dot] N [dot] N", "N (dot) N (dot) N (dot) N"],
    "card": ["9999 9999 9999 999L", "9999-9999-9999-999L", "9999.9999.9999.999L", "9999/9999/9999/999L", "999999999999999L", "9999_9999_9999_999L"],
    "phone": ["+9 (999) 999-9999", "+99 999 9999999", "(999) 999-9999", "999-999-9999", "999 999 9999", "999.999.9999", "(999) 9999999", "(999) 999 99 99"],
}
#: What looks alike and is none.
OTHERS = [
    "order 99999999", "no. 9999999", "invoice 9999-99999", "on 9999-99-99", "at 99:99", "on 99.99.9999", "version 9.9.9", "version 9.99", "page 99 of 999", "from 9999 to 9999",
    "for 9,999.99", "99 percent", "99 99 99", "999 999", "a dot at the end", "the red dot", "every dot in A", "dot A", "look at A", "at 9 in A", "section 9.9", "9999 A", "999 A and 999 A",
    "999-9-99-999999-9", "A_9999", "A9", "99", "9", "A at 99 dot", "id 999999999999", "9999999999", "9/9", "99x99", "#999", "connect the dots at A", "9999999999999999",
]
FILLERS = "the a of and to in is was for on with as by it at from or that this are be we you call write mail reach ask number card host see".split()
SYLLABLES = "an be co da el fi go ha in jo ka li mo ne or pa ro sa ti ul va wi".split()
ENDINGS = ["com", "org", "net", "example", "io", "edu"]


def check_digit(digits: str) -> str:
    """The digit that makes a card number of ``digits`` valid."""
    values = [int(c) for c in reversed(digits)]
    return str(-(sum(sum(divmod(2 * v, 10)) for v in values[::2]) + sum(values[1::2])) % 10)


def filled(form: str, draw: random.Random) -> str:
    """The form with letters and digits drawn for its places."""
    name = lambda: "".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 4)))
    values = {"A": name, "Z": lambda: draw.choice(ENDINGS), "N": lambda: str(draw.randint(0, 255)), "9": lambda: str(draw.randint(0, 9))}
    out = re.sub(r"(?<![A-Z])[AZN](?![A-Z])|9", lambda m: values[m[0]](), form)
    return out.replace("L", check_digit(re.sub("[^0-9]", "", out))) if form.endswith("L") else out


def labelled_sentences(count: int = 1500, seed: int = 1) -> tuple[list[str], list[list[tuple[int, int, int]]]]:
    """``count`` sentences and the spans of personal data in each: start, end and number of the kind."""
    draw, texts, spans = random.Random(seed), [], []
    words = lambda: [draw.choice(FILLERS) if draw.random() < 0.6 else filled("A", draw) for _ in range(draw.randint(0, 6))]
    for _ in range(count):
        text, found = " ".join(words()), []
        for _ in range(draw.randint(1, 3)):
            kind = draw.choice(KINDS) if draw.random() < 0.4 else None
            piece = filled(draw.choice(FORMS[kind] if kind else OTHERS), draw)
            text += " " * bool(text)
            if kind:
                found.append((len(text), len(text) + len(piece), KINDS.index(kind)))
            text += piece + draw.choice(["", "", ",", "."]) + " " + " ".join([draw.choice(FILLERS), *words()])
        texts.append(text)
        spans.append(found)
    return texts, spans
