"""A small labelled table of personal data in sentences, all of it made up.

``[kind:value]`` marks personal data; other numbers and signs are harmless.
Values come from documentation ranges (example domains, 555-01xx numbers,
192.0.2.0/24 and its like, test card numbers).
"""

SENTENCES = """
Write to [email:jo.doe@example.com] for details.
Her address is [email:k_lee+news@mail.example.org], not the old one.
Contact: [email:info@example.net]
Reach me (at [email:a.b.c@sub.example.com]) any day.
Send it to [email:sam (at) example.com] today.
My mail is [email:kim at example dot org] as before.
Mail [email:pat[at]example.net] or call.
Write to [email:max @ example.com] please.
Schreib an [email:anna.k@example.de] bis morgen.
Escribe a [email:luis99@example.es] hoy.
The server [ip:192.0.2.17] did not answer.
Login from [ip:198.51.100.4] at noon.
Ping [ip:203.0.113.250], then wait.
Blocked host: [ip:192.0.2.1]
Connexion depuis [ip:198.51.100.77] hier.
Call [phone:+1 (212) 555-0142] after five.
Phone: [phone:+44 20 7946 0018]
Ring me on [phone:+1-303-555-0177] tomorrow.
Call [phone:(415) 555-0133] after five.
Phone: [phone:212-555-0199] or come by.
Tel. [phone:303 555 0121] in the evening.
My phone number is [phone:(617) 555-0155], thanks.
Ruf [phone:+49 30 5550 0199] an.
Llama al [phone:+34 91 555 0123] luego.
My card number is [card:4111 1111 1111 1111] and it expires soon.
Charge card [card:5555-5555-5555-4444] now.
Visa [card:4111111111111111] was declined.
Pay with card [card:4012888888881881] today.
Card: [card:3782 822463 10005]
Card number [card:4111.1111.1111.1111] on file.
Charge [card:5555.5555.5555.4444] for it.
Kreditkarte [card:4222 2222 2222 2222] bitte.
The order 4401553578478930 has been sent.
See hash 9321955660381726 in the log.
It was the one with 7086638319846192 on it.
Die Nummer 5927243074273351 steht dort.
Y luego 4424350973062887 en la lista.
Token = "3c4226790fc3f8022bcc4434e93601b2005f1325" here.
Licensed under the Apache License, Version 2.0.
Upgrade to version 10.4.2 before May.
The build 1.22.333 failed twice.
See section 4.1.2.3.9 of the manual.
In 1999 and 2024 we sold 1,250,000 units.
The meeting is on 2024-05-17 at 10:30.
On 03/04/2021 it cost $1,299.99 or so.
Chapter 12, page 345, line 6.
It rose by 3.5 % to 12.75 in 2020.
Scores were 3-2, 4-4 and 10-0.
Lines 100-200 and 300-400 are missing.
ISBN 978-3-16-148410-0 is on the cover.
Follow @sunny_days for more.
Meet @ the corner at 7.
They paid @ 5 each for 20.
Room 555, floor 12, house 0142.
Serial AB-1234-5678-90 was found.
The ratio was 16:9, later 4:3.
Add 2 + 2 and 10 - 3.
A total of 123456789012 bytes.
Nothing to see here at all.
"""
