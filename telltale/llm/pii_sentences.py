"""Handwritten sentences with PII annotated as ``[kind value]``. All people are fictional."""

import re
from collections.abc import Callable

from telltale.llm.pii_patterns import Span

LABEL_PATTERN = re.compile(r"\[(\w+) ([^]]+)\]")
LABELLED_SENTENCES = """\
Patient: [name Maria Okafor]
Customer: [name Peter Lindqvist], order 48213
From: [name Hannah Baum]
Applicant [name Omar Haddad] lives at [address 48 Harbour Road].
Emergency contact: [name Lucy Tran] ([local_phone 555-201-7788])
[name David Moreau], 57, was taken to hospital on Friday.
[name Priya Raman], a nurse at the clinic, declined to comment.
[name Tobiah Wrenfield], 31, of [address 7 Mill Lane], pleaded guilty.
[name Grace Holloway] was born on [birth_date 1984-03-19] in Leeds.
[name Kenji Mori] said that the bridge would reopen in May.
[name Elena Petrova] and [name Samuel Reyes] married last spring.
[name James O. Whitlock] has been appointed treasurer.
[name Anna Keller-Ruiz] teaches chemistry.
[name Oriel Vantongeren] told reporters that she was unhurt.
"We never saw it coming," said [name Marek Dudek].
According to [name Sarah Whitcombe], the figures are wrong.
Please forward the invoice to [name Daniel Osei] by Monday.
I spoke with [name Rachel Kim] about the lease.
The prize went to [name Carlos Mendes] for his second novel.
Police are looking for [name Thomas Brandt], who left home on Sunday.
Our neighbour [name Ingrid Solberg] waters the plants.
She is survived by her son, [name Michael Duarte].
Thanks to [name Fatima Noor] for the photographs.
The account belongs to [name Robert Ashby], SSN [national_id 512-44-0917].
Yesterday [name Emily Sato] moved to [address 1220 Cedar Avenue].
Ask [name George Pallis] if you need a key.
Posted by [name Nina Falk] on 12 March
Witness: [name Yusuf Demir], date of birth [birth_date 02/11/1990]
Dr. [name Helen Marsh] will see you at noon.
Sincerely, [name Paul Irving]
The meeting was chaired by [name Laura Bianchi].
You can reach [name Kevin Doyle] on [local_phone (555) 310-4471].
The United Nations met in New York on Tuesday.
New Zealand exports wool, wine and butter.
Subject: Quarterly Report
Status: Not Started
Location: San Francisco
Category: Home Improvement
She studied at Boston University and works for General Electric.
The train from Buenos Aires was late again.
Machine Learning is taught in the second year.
Visual Studio was updated last night.
According to Central Bank figures, prices rose.
Chapter Seven, page 42, was left out.
We walked from Hyde Park to Tower Bridge.
Read our Privacy Policy and Cookie Settings.
The Supreme Court has adjourned until October.
Thanks to Open Source tools, the job took a day.
This work is shared under a Creative Commons licence.
Copyright 2019 Acme Holdings. All Rights Reserved.
Mount Everest and Lake Victoria are on the list.
The prize went to Northern Lights for best design.
Happy New Year to all our readers.
World War II ended in 1945.
Ask Customer Service if you need a refund.
It rained on Good Friday and on Easter Monday.
""".splitlines()
# Given names that are common in several countries.
GIVEN_NAMES = """
    Adam Ahmed Alan Alex Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Ann Anna Anne Anthony Antonio Barbara
    Ben Benjamin Bob Brian Carlos Carol Catherine Charles Charlotte Chris Christopher Claire Daniel David Deborah Diana
    Edward Elena Elizabeth Emily Emma Eric Eva Fatima Frank Gary George Grace Hannah Hans Harry Helen Henry Ivan Jack
    Jacob James Jane Jason Jean Jennifer Jessica Joan John Jonathan José Joseph Juan Julia Karen Kate Kevin Laura Linda
    Lisa Lucas Lucy Luis Margaret Maria Marie Mark Martin Mary Matthew Michael Michelle Mohammed Nancy Nicholas Nina
    Olga Oliver Olivia Omar Patricia Patrick Paul Peter Pierre Priya Rachel Raj Rebecca Richard Robert Ruth Ryan Samuel
    Sandra Sara Sarah Scott Simon Sofia Sophie Stephen Steven Susan Thomas Tom Victor Wei William
""".split()


def parse_labelled_sentence(
    sentence: str, value_of: Callable[[str, str], str] = lambda kind, value: value
) -> tuple[str, list[Span]]:
    """Parse an annotated sentence into plain text and spans. ``value_of`` can replace each annotated value."""
    text, *parts = LABEL_PATTERN.split(sentence)
    spans = []
    for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        value = value_of(kind, value)
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans
