"""Invented labelled texts from which the secret scan learns what credentials and harmless strings look like.

Every value is drawn at random from the alphabet of its kind, so none of them opens anything.
"""

from __future__ import annotations

import random
import string

_HEX, _DIGITS, _UPPER, _LETTERS = "0123456789abcdef", string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits
#: Publicly documented forms of access keys: a prefix, an alphabet and a length.
KEY_FORMS = (("AKIA", _UPPER, 16), ("ghp_", _LETTERS, 36), ("gho_", _LETTERS, 36), ("glpat-", _LETTERS, 20), ("sk_live_", _LETTERS, 24), ("xoxb-", _LETTERS, 40), ("AIza", _LETTERS, 35), ("eyJ", _LETTERS, 90), ("", _LETTERS + "+/", 64))
NAMES = ("password", "passwd", "db_password", "api_key", "apiKey", "API_KEY", "secret", "client_secret", "token", "access_token", "auth", "private_key", "credentials")
ASSIGNED = ('{n} = "{v}"', "{n} = '{v}'", "{n}={v}", "{n}: {v}", '"{n}": "{v}",', "export {n}={v}", "{n}   =\n  \"{v}\"", "?user=me&{n}={v}&page=2")
LOOSE = ("{v}", "deployed with {v} today", 'connect("{v}")', "old one was {v}, please change it", "{v}\n{w}", "- {v}", "curl -H 'X-Id: {v}'", "{w} {v} {w}")
#: Where words without digits and symbols are a passphrase, not prose or code.
QUOTED = ('{n} = "{v}"', "{n} = '{v}'", '"{n}": "{v}",')
ADDRESSES = ("postgres://{w}:{v}@db.{w}.org/main", "see https://{w}:{v}@{w}.net", "amqp://{w}:{v}@10.0.0.7:5672")
#: Harmless strings; # stands for a digit, % for a hexadecimal digit.
HARMLESS = (
    "card 4###-####-####-####", "call 00##-###-####-####", "20######T######.######", "sha256: " + "%" * 64, "commit " + "%" * 40, "md5=" + "%" * 32, "ISBN 978-#-##-######-#.", "account ####################",
    "{w}.org/archive/20##/##/{w}-{w}-{w}-{w}.html", "{w}_{w}_{w}_report_20##_final.tar.gz", "id {w}-{w}-{w}-##", "version-{w}-#.##.#-{w}-{w}", "{W}{W}{W}{W}{W}#", "{w}{w}{w}{w}{w}.##", "============####============", "request %%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "{n}: the {w} of the {w}", "{n} = None", '{n} = "changeme"', '{n} = "your_{w}_here"', "{n} = ${{{w}}}", "{n} = get_{w}(x)", "{n}: str", "{n}: ##", '{n} = "xxxxxxxxxxxx"', "{n}: {w}, {w} and {w}",
)


def labelled_texts(each: int = 100, seed: int = 5) -> list[tuple[str, float]]:
    """``each`` texts of every kind, with 1 if they hold a credential and 0 if not."""
    draw = random.Random(seed)
    of = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    word = lambda: of("aeiou", 1).join((of(string.ascii_lowercase, 2), of(string.ascii_lowercase, draw.randrange(1, 5))))

    def key() -> str:
        start, alphabet, length = draw.choice(KEY_FORMS)
        return start + of(alphabet, length)

    def password() -> str:
        return draw.choice([lambda: word() + of("!#$%*?", 1) + of(_LETTERS, draw.randrange(4, 12)), lambda: word() + word() + word() + of(_DIGITS, 2), lambda: word() + of(_DIGITS, draw.randrange(1, 4)) + of(_LETTERS, draw.randrange(3)), lambda: of(_HEX, draw.choice([16, 32, 40])), key])()

    def filled(form: str, value: str = "") -> str:
        while "{w}" in form:
            form = form.replace("{w}", word(), 1)
        while "{W}" in form:
            form = form.replace("{W}", word().title(), 1)
        return form.replace("{n}", draw.choice(NAMES)).replace("{v}", value).replace("{{", "{").replace("}}", "}")

    def numbered(form: str) -> str:
        return "".join(draw.choice(_DIGITS) if c == "#" else draw.choice(_HEX) if c == "%" else c for c in form)

    def phrase() -> str:
        return "".join(word() for _ in range(draw.randrange(2, 6)))

    bad = [filled(form, value()) for forms, value in ((ASSIGNED, password), (QUOTED, phrase), (LOOSE, key), (ADDRESSES, password)) for form in forms for _ in range(each)]
    good = [filled(numbered(form)) for form in HARMLESS for _ in range(each)]
    around = lambda text: f"{word()} {word()}. {text} {word()} {word()}" if draw.random() < 0.7 else text
    return [(around(t), 1.0) for t in bad] + [(around(t), 0.0) for t in good]
