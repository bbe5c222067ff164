"""How well the learned part finds personal data in lines that it was not trained on."""

import re

from pyspark.sql import functions as F

from eventsieve.llm.personal_data import LABELLED, TRIM, personal_data

# Credentials and addresses made up for this test; [kind text] marks what is to be found.
UNSEEN = """
my password is [secret otter73] at work
our passwd is [secret violet9]
password: [secret strawberry]
password: [secret moonraker] for the second floor
Password: [secret applecart]
passwd: [secret bluewater] on the old host
login clerk, password [secret cactus4]!
user mia, password [secret velvet310].
secret: [secret woodpecker]
token = [secret "3c9e1f7b5d2a4860bb17cc29dd3e4f5061728394"] was revoked
api_key = [secret "zk7h6g5f4d3s2a1q0w9e8r7t6y5u"] for the demo
write to [email vera (at) mail.example] before noon
mail [email kim.lund (at) home.example] instead
mail [email staff@mailroom] now
send it to [email root@nas] please
call [phone (312) 555-0177] after six
his number is [phone (503) 555-0111] at home
password: required for guests
password: must be changed after 60 days
password: at least one digit
password: not shown
the password is required on every page
the password is too long
a password must not hold spaces
the secret of the old house was a door
secret: nobody ever asked
token: one word or sign
key: the third from the left
enter the password, then press the button
login is open to all members
they sat (at last) by the fire
it took 35 minutes and 400 steps
see page 31, table 8
version 5.3 came out in 2017
he paid 2,750 for the boat
Note: bring 3 copies
The result: a draw.
the keys lay on the table
Das Passwort steht nicht im Buch.
La clave del problema es el tiempo.
"""


def test_unseen_lines_are_labelled_well(texts):
    lines = UNSEEN.strip().splitlines()
    assert not set(lines) & set(LABELLED.splitlines())
    marked = re.compile(r"\[(\w+) ([^\]]+)\]")
    rows = [(i, marked.sub(r"\2", line)) for i, line in enumerate(lines)]
    wanted = {(i, kind, span.strip(TRIM)) for i, line in enumerate(lines) for kind, span in marked.findall(line)}
    spans = texts(rows).select("doc_id", "text", F.explode(personal_data("text")).alias("span"))
    found = {(r.doc_id, r.span.kind, r.text[r.span.start : r.span.end].strip(TRIM)) for r in spans.collect()}
    right = len(found & wanted)
    assert right >= 0.9 * len(found), found - wanted
    assert right >= 0.8 * len(wanted), wanted - found
