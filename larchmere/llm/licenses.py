"""Find license statements in documents with ordered signature rules.

Rules come from two lists written by hand: the names of licenses, and the wording of
their texts and notices, which often stand without a name. From surest to weakest: an
SPDX tag, a license's own wording, a grant ("licensed under ..."), and the bare name.
A rule's pattern runs only on texts that hold the words of its keyword. Where
detections overlap, the surer one stays and whatever lies inside it is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.llm.words import PUNCTUATED, blocks

# Phrases whose words stand consecutively, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# SPDX identifier, words that every mention holds in lower case, and how
# texts write the name. Versioned names stand before the general ones.
LICENSES = [
    ("AGPL-3.0", "affero", r"(?:GNU )?Affero (?:General Public|GPL) Licen[sc]e,? ?(?:version |v\.? ?)?3(?:\.0)?"),
    ("AGPL-1.0", "affero", r"Affero General Public Licen[sc]e,? ?(?:version |v\.? ?)?1(?:\.0)?"),
    ("AGPL-3.0", "affero", r"(?:GNU )?Affero General Public Licen[sc]e,? as published by the Free Software Foundation[,;:]? (?:either )?version 3(?:\.0)?"),
    ("AGPL", "affero", r"(?:GNU )?Affero General Public Licen[sc]e"),
    ("AGPL", "agpl", r"(?:GNU )?AGPL(?:[- ]?v?\d(?:\.\d)?)?"),
    ("LGPL-3.0", "lesser", r"(?:GNU )?Lesser General Public Licen[sc]e,? ?(?:version |v\.? ?)?3(?:\.0)?"),
    ("LGPL-2.1", "lesser", r"(?:GNU )?Lesser General Public Licen[sc]e,? ?(?:version |v\.? ?)?2\.1"),
    ("LGPL-2.0", "library", r"(?:GNU )?Library General Public Licen[sc]e(?:,? ?(?:version |v\.? ?)?2(?:\.0)?)?"),
    ("LGPL-3.0", "lesser", r"(?:GNU )?Lesser General Public Licen[sc]e,? as published by the Free Software Foundation[,;:]? (?:either )?version 3(?:\.0)?"),
    ("LGPL-2.1", "lesser", r"(?:GNU )?Lesser General Public Licen[sc]e,? as published by the Free Software Foundation[,;:]? (?:either )?version 2\.1"),
    ("LGPL", "lesser", r"(?:GNU )?Lesser General Public Licen[sc]e"),
    ("LGPL", "lgpl", r"(?:GNU )?LGPL(?:[- ]?v?\d(?:\.\d)?)?"),
    ("GPL-3.0", "general public", r"(?:GNU )?General Public Licen[sc]e,? ?(?:version |v\.? ?)?3(?:\.0)?"),
    ("GPL-2.0", "general public", r"(?:GNU )?General Public Licen[sc]e,? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("GPL-1.0", "general public", r"(?:GNU )?General Public Licen[sc]e,? ?(?:version |v\.? ?)?1(?:\.0)?"),
    ("GPL-3.0", "general public", r"(?:GNU )?General Public Licen[sc]e,? as published by the Free Software Foundation[,;:]? (?:either )?version 3(?:\.0)?"),
    ("GPL-2.0", "general public", r"(?:GNU )?General Public Licen[sc]e,? as published by the Free Software Foundation[,;:]? (?:either )?version 2(?:\.0)?"),
    ("GPL-1.0", "general public", r"(?:GNU )?General Public Licen[sc]e,? as published by the Free Software Foundation[,;:]? (?:either )?version 1(?:\.0)?"),
    ("GPL", "general public", r"(?:GNU )?General Public Licen[sc]e"),
    ("GPL", "gpl", r"(?:GNU )?GPL(?:[- ]?v?\d(?:\.\d)?)?"),
    ("GFDL-1.3", "documentation", r"(?:GNU )?Free Documentation Licen[sc]e,? ?(?:version |v\.? ?)?1\.3"),
    ("GFDL", "documentation", r"(?:GNU )?Free Documentation Licen[sc]e"),
    ("Apache-2.0", "apache", r"Apache(?: Software)? Licen[sc]e,? ?(?:version |v\.? ?|-)?2(?:\.0)?"),
    ("Apache-2.0", "apache", r"Apache,? ?(?:version |v\.? ?|-)?2(?:\.0|(?:\.0)? Licen[sc]e)"),
    ("Apache-1.1", "apache", r"Apache(?: Software)? Licen[sc]e,? ?(?:version |v\.? ?)?1\.1"),
    ("Apache-1.0", "apache", r"Apache(?: Software)? Licen[sc]e,? ?(?:version |v\.? ?)?1(?:\.0)?"),
    ("MIT-0", "mit", r"MIT No Attribution(?: Licen[sc]e)?"),
    ("MIT", "mit", r"MIT[- ](?:X11[- ])?(?:style )?Licen[sc]e"),
    ("X11", "x11", r"X11 Licen[sc]e"),
    ("ISC", "isc", r"ISC Licen[sc]e"),
    ("0BSD", "bsd", r"(?:Zero[- ]Clause BSD|0BSD)(?: Licen[sc]e)?"),
    ("BSD-2-Clause", "bsd", r"(?:(?:2|two)[- ]Clause|Simplified|FreeBSD) (?:BSD )?Licen[sc]e"),
    ("BSD-3-Clause", "bsd", r"(?:(?:3|three)[- ]Clause|New|Modified|Revised) BSD Licen[sc]e"),
    ("BSD-4-Clause", "bsd", r"(?:(?:4|four)[- ]Clause|Original) BSD Licen[sc]e"),
    ("BSD", "bsd", r"BSD(?:[- ]style)? Licen[sc]e"),
    ("MPL-2.0", "mozilla", r"Mozilla Public Licen[sc]e,? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("MPL-1.1", "mozilla", r"Mozilla Public Licen[sc]e,? ?(?:version |v\.? ?)?1\.1"),
    ("MPL-1.0", "mozilla", r"Mozilla Public Licen[sc]e,? ?(?:version |v\.? ?)?1\.0"),
    ("MPL", "mozilla", r"Mozilla Public Licen[sc]e"),
    ("EPL-2.0", "eclipse", r"Eclipse Public Licen[sc]e,? ?(?:version |v\.? ?|- v ?)?2(?:\.0)?"),
    ("EPL-1.0", "eclipse", r"Eclipse Public Licen[sc]e(?:,? ?(?:version |v\.? ?|- v ?)?1(?:\.0)?)?"),
    ("CDDL-1.1", "common development", r"Common Development and Distribution Licen[sc]e,? ?(?:version |v\.? ?)?1\.1"),
    ("CDDL-1.0", "common development", r"Common Development and Distribution Licen[sc]e(?:,? ?(?:version |v\.? ?)?1\.0)?"),
    ("CPL-1.0", "common public", r"Common Public Licen[sc]e(?:,? ?(?:version |v\.? ?)?1\.0)?"),
    ("CPAL-1.0", "common public attribution", r"Common Public Attribution Licen[sc]e(?: 1\.0)?"),
    ("EUPL-1.2", "european union", r"European Union Public Licen[sc]e,? ?(?:version |v\.? ?)?1\.2"),
    ("EUPL-1.1", "european union", r"European Union Public Licen[sc]e(?:,? ?(?:version |v\.? ?)?1\.1)?"),
    ("CC0-1.0", "cc0", r"CC0(?:[- ]1\.0)?(?: Universal)?"),
    ("CC-BY-NC-SA-4.0", "cc", r"CC[- ]BY[- ]NC[- ]SA[- ]4\.0"),
    ("CC-BY-NC-SA-3.0", "cc", r"CC[- ]BY[- ]NC[- ]SA(?:[- ]3\.0)?"),
    ("CC-BY-NC-ND-4.0", "cc", r"CC[- ]BY[- ]NC[- ]ND[- ]4\.0"),
    ("CC-BY-NC-ND-3.0", "cc", r"CC[- ]BY[- ]NC[- ]ND(?:[- ]3\.0)?"),
    ("CC-BY-NC-4.0", "cc", r"CC[- ]BY[- ]NC[- ]4\.0"),
    ("CC-BY-NC-3.0", "cc", r"CC[- ]BY[- ]NC(?:[- ]3\.0)?"),
    ("CC-BY-ND-4.0", "cc", r"CC[- ]BY[- ]ND[- ]4\.0"),
    ("CC-BY-ND-3.0", "cc", r"CC[- ]BY[- ]ND(?:[- ]3\.0)?"),
    ("CC-BY-SA-4.0", "cc", r"CC[- ]BY[- ]SA[- ]4\.0"),
    ("CC-BY-SA-3.0", "cc", r"CC[- ]BY[- ]SA(?:[- ]3\.0)?"),
    ("CC-BY-4.0", "cc", r"CC[- ]BY[- ]4\.0"),
    ("CC-BY-3.0", "cc", r"CC[- ]BY[- ]3\.0"),
    ("CC-BY-NC-SA", "creative commons", r"Creative Commons Attribution[- ]Non-?Commercial[- ]Share-?Alike(?: \d\.\d)?"),
    ("CC-BY-NC-ND", "creative commons", r"Creative Commons Attribution[- ]Non-?Commercial[- ]No-?Deriv(?:ative)?s(?: \d\.\d)?"),
    ("CC-BY-NC", "creative commons", r"Creative Commons Attribution[- ]Non-?Commercial(?: \d\.\d)?"),
    ("CC-BY-SA", "creative commons", r"Creative Commons Attribution[- ]Share-?Alike(?: \d\.\d)?"),
    ("CC-BY-ND", "creative commons", r"Creative Commons Attribution[- ]No-?Deriv(?:ative)?s(?: \d\.\d)?"),
    ("CC-BY", "creative commons", r"Creative Commons Attribution(?: \d\.\d)?"),
    ("ODbL-1.0", "open database", r"Open Database Licen[sc]e(?: \(ODbL\))?(?: v?1\.0)?"),
    ("ODC-By-1.0", "open data commons", r"Open Data Commons Attribution Licen[sc]e(?: v?1\.0)?"),
    ("PDDL-1.0", "public domain", r"Public Domain Dedication and Licen[sc]e(?: v?1\.0)?"),
    ("OGL-UK-3.0", "government", r"Open Government Licen[sc]e(?: v?3\.0)?"),
    ("Artistic-2.0", "artistic", r"Artistic Licen[sc]e,? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("Artistic-1.0", "artistic", r"Artistic Licen[sc]e(?:,? ?(?:version |v\.? ?)?1\.0)?"),
    ("BSL-1.0", "boost", r"Boost Software Licen[sc]e(?:,? ?(?:-|version )? ?(?:version )?1\.0)?"),
    ("BUSL-1.1", "business source", r"Business Source Licen[sc]e(?: 1\.1)?"),
    ("SSPL-1.0", "server side", r"Server Side Public Licen[sc]e(?:,? ?(?:version |v\.? ?)?1(?:\.0)?)?"),
    ("Elastic-2.0", "elastic", r"Elastic Licen[sc]e,? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("PSF-2.0", "python software", r"Python Software Foundation Licen[sc]e(?:,? ?(?:version |v\.? ?)?2(?:\.0)?)?"),
    ("PHP-3.01", "php", r"PHP Licen[sc]e(?:,? ?(?:version |v\.? ?)?3(?:\.0\d?)?)?"),
    ("Ruby", "ruby", r"Ruby Licen[sc]e"),
    ("Zlib", "zlib", r"zlib(?:/libpng)? Licen[sc]e"),
    ("Libpng", "libpng", r"libpng Licen[sc]e"),
    ("OpenSSL", "openssl", r"OpenSSL Licen[sc]e"),
    ("OFL-1.1", "open font", r"(?:SIL )?Open Font Licen[sc]e(?:,? ?(?:version |v\.? ?)?1\.1)?"),
    ("Unlicense", "unlicense", r"(?:The )?Unlicen[sc]e"),
    ("WTFPL", "wtfpl", r"WTFPL(?: ?v?2)?"),
    ("MS-PL", "microsoft public", r"Microsoft Public Licen[sc]e"),
    ("MS-RL", "microsoft reciprocal", r"Microsoft Reciprocal Licen[sc]e"),
    ("OSL-3.0", "open software", r"Open Software Licen[sc]e(?:,? ?(?:version |v\.? ?)?3(?:\.0)?)?"),
    ("AFL-3.0", "academic free", r"Academic Free Licen[sc]e(?:,? ?(?:version |v\.? ?)?3(?:\.0)?)?"),
    ("Beerware", "beer", r"Beer-?ware Licen[sc]e"),
    ("NCSA", "ncsa", r"(?:University of Illinois/)?NCSA Open Source Licen[sc]e"),
]

# SPDX identifier, words that every such text holds in lower case, and wording of the
# license or of its standard notice. A blank stands for white space and comment signs.
WORDINGS = [
    ("MIT", "permission charge associated", r"Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "substantial portions", r"The above copyright notice and this permission notice(?: \(including the next paragraph\))? shall be included in all copies or substantial portions of the Software"),
    ("MIT", "mit-style governed", r"Use of this source code is governed by an MIT-style licen[sc]e"),
    ("X11", "advertising contained", r"Except as contained in this notice, the names? of [^;]{1,120}? shall not be used in advertising or otherwise to promote"),
    ("NCSA", "deal software restriction", r"to deal with the Software without restriction"),
    ("JSON", "good evil", r"The Software shall be used for Good, not Evil"),
    ("ISC", "permission fee granted", r"Permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("0BSD", "permission fee granted", r"Permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted\."),
    ("HPND", "permission fee documentation", r"Permission to use, copy, modify,? and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("NTP", "permission fee documentation", r"Permission to use, copy, modify,? and distribute this software and its documentation for any purpose with or without fee is hereby granted"),
    ("PostgreSQL", "fee written agreement", r"for any purpose, without fee, and without a written agreement is hereby granted"),
    ("libtiff", "permission sell fee", r"Permission to use, copy, modify, distribute, and sell this software and its documentation for any purpose is hereby granted without fee"),
    ("BSD", "redistribution binary permitted", r"Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "redistributions retain", r"Redistributions of source code must retain the (?:above )?copyright notice"),
    ("BSD", "redistributions reproduce", r"Redistributions in binary form must reproduce the (?:above )?copyright notice"),
    ("BSD", "bsd-style governed", r"Use of this source code is governed by a BSD-style licen[sc]e"),
    ("BSD-3-Clause", "neither endorse", r"Neither the names? of [^;]{1,160}? may be used to endorse or promote products derived from this software"),
    ("BSD-3-Clause", "author endorse", r"The names? of the authors? may not be used to endorse or promote products derived from this software"),
    ("BSD-4-Clause", "advertising acknowled", r"All advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("BSD-3-Clause-Clear", "patent express", r"No express or implied licen[sc]es to any party's patent rights are granted by this licen[sc]e"),
    ("Apache-2.0", "contributor agreements asf", r"Licensed to the Apache Software Foundation \(ASF\) under one or more contributor licen[sc]e agreements"),
    ("Apache-2.0", "except compliance", r"you may not use this file except in compliance with the Licen[sc]e"),
    ("Apache-2.0", "required applicable basis", r"Unless required by applicable law or agreed to in writing, software distributed under the Licen[sc]e is distributed on an .{1,6}AS IS.{1,6} BASIS"),
    ("Apache-2.0", "contributor perpetual", r"each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright licen[sc]e"),
    ("Apache-2.0", "apache.org", r"apache\.org/licenses/LICENSE-2\.0"),
    ("Apache-1.1", "includes apache", r"This product includes software developed by the Apache Software Foundation"),
    ("Apache-1.0", "includes apache", r"This product includes software developed by the Apache Group"),
    ("GPL-3.0", "june 2007", r"GNU General Public License,? Version 3, 29 June 2007"),
    ("GPL-2.0", "june 1991", r"GNU General Public License,? Version 2, June 1991"),
    ("GPL-1.0", "february 1989", r"GNU General Public License,? Version 1, February 1989"),
    ("GPL-3.0", "copyleft kinds", r"The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("GPL-2.0", "freedom designed", r"The licenses for most software are designed to take away your freedom to share and change it"),
    ("GPL-3.0", "gnu.org", r"gnu\.org/licenses/gpl-3\.0"),
    ("GPL-2.0", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("LGPL-3.0", "june 2007", r"GNU Lesser General Public License,? Version 3, 29 June 2007"),
    ("LGPL-2.1", "february 1999", r"GNU Lesser General Public License,? Version 2\.1, February 1999"),
    ("LGPL-2.0", "june 1991", r"GNU Library General Public License,? Version 2, June 1991"),
    ("LGPL-3.0", "gnu.org", r"gnu\.org/licenses/lgpl-3\.0"),
    ("LGPL-2.1", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("AGPL-3.0", "november 2007", r"GNU Affero General Public License,? Version 3, 19 November 2007"),
    ("AGPL-3.0", "copyleft cooperation", r"a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community"),
    ("AGPL-3.0", "gnu.org", r"gnu\.org/licenses/agpl-3\.0"),
    ("GFDL", "invariant", r"with no Invariant Sections, no Front-Cover Texts,? and no Back-Cover Texts"),
    ("GFDL", "gnu.org", r"gnu\.org/(?:licenses|copyleft)/fdl"),
    ("MPL-2.0", "form mozilla", r"This Source Code Form is subject to the terms of the Mozilla Public Licen[sc]e, v\. 2\.0"),
    ("MPL-2.0", "mpl obtain", r"If a copy of the MPL was not distributed with this file, you can obtain one at"),
    ("MPL-2.0", "mozilla.org", r"mozilla\.org/(?:en-US/)?MPL/2\.0"),
    ("MPL-1.1", "contents mozilla", r"The contents of this file are subject to the Mozilla Public Licen[sc]e Version 1\.1"),
    ("MPL-1.1", "mozilla.org", r"mozilla\.org/MPL/MPL-1\.1"),
    ("EPL-2.0", "secondary licenses", r"This Source Code may also be made available under the following Secondary Licenses"),
    ("EPL-2.0", "eclipse.org", r"eclipse\.org/(?:legal/epl-2\.0|legal/epl-v20|org/documents/epl-2\.0)"),
    ("EPL-1.0", "eclipse.org", r"eclipse\.org/(?:legal/epl-v10|org/documents/epl-v10)"),
    ("CDDL-1.0", "cddl header", r"When distributing Covered Code, include this CDDL HEADER in each file"),
    ("BSL-1.0", "organization accompanying", r"Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("BSL-1.0", "boost.org", r"boost\.org/LICENSE_1_0\.txt"),
    ("Zlib", "as-is provided", r"This software is provided .as-is., without any express or implied warranty"),
    ("Zlib", "misrepresented", r"The origin of this software must not be misrepresented"),
    ("Zlib", "altered marked", r"Altered source versions must be plainly marked as such"),
    ("Libpng", "png supplied", r"The PNG Reference Library is supplied .AS IS."),
    ("Unlicense", "unencumbered", r"This is free and unencumbered software released into the public domain"),
    ("Unlicense", "anyone compile", r"Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("Unlicense", "unlicense.org", r"(?<![\w.])unlicense\.org"),
    ("WTFPL", "wtfpl.net", r"(?<!\w)wtfpl\.net"),
    ("WTFPL", "want public", r"Do What The F\w+ You Want To Public Licen[sc]e"),
    ("Beerware", "retain stuff", r"As long as you retain this notice you can do whatever you want with this stuff"),
    ("CC0-1.0", "waived neighb", r"waived all copyright and related or neighbou?ring rights"),
    ("CC0-1.0", "dedicated waiving", r"dedicated the work to the public domain by waiving all of"),
    ("CC0-1.0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("CC-PDM-1.0", "creativecommons.org", r"creativecommons\.org/publicdomain/mark/1\.0"),
    ("CC-BY-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by/4\.0"),
    ("CC-BY-3.0", "creativecommons.org", r"creativecommons\.org/licenses/by/3\.0"),
    ("CC-BY-2.0", "creativecommons.org", r"creativecommons\.org/licenses/by/2\.0"),
    ("CC-BY-SA-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/4\.0"),
    ("CC-BY-SA-3.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/3\.0"),
    ("CC-BY-SA-2.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/2\.0"),
    ("CC-BY-NC-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc/4\.0"),
    ("CC-BY-NC-3.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc/3\.0"),
    ("CC-BY-ND-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nd/4\.0"),
    ("CC-BY-ND-3.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nd/3\.0"),
    ("CC-BY-NC-SA-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-sa/4\.0"),
    ("CC-BY-NC-SA-3.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-sa/3\.0"),
    ("CC-BY-NC-ND-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-nd/4\.0"),
    ("CC-BY-NC-ND-3.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-nd/3\.0"),
    ("CC-BY", "appropriate credit", r"You must give appropriate credit, provide a link to the licen[sc]e, and indicate if changes were made"),
    ("CC-BY-SA", "contributions original", r"you must distribute your contributions under the same licen[sc]e as the original"),
    ("CC-BY-ND", "remix modified", r"If you remix, transform, or build upon the material, you may not distribute the modified material"),
    ("ODbL-1.0", "opendatacommons.org", r"opendatacommons\.org/licenses/odbl"),
    ("ODC-By-1.0", "opendatacommons.org", r"opendatacommons\.org/licenses/by"),
    ("PDDL-1.0", "opendatacommons.org", r"opendatacommons\.org/licenses/pddl"),
    ("OGL-UK-3.0", "encouraged re-use", r"You are encouraged to use and re-use the Information that is available under this licen[sc]e freely and flexibly"),
    ("OGL-UK-3.0", "nationalarchives.gov.uk", r"nationalarchives\.gov\.uk/doc/open-government-licence/version/3"),
    ("OFL-1.1", "fonts bundled", r"The fonts, including any derivative works, can be bundled, embedded, redistributed and/or sold with any software"),
    ("OFL-1.1", "sil.org", r"(?:scripts|openfontlicense)\.sil\.org/OFL"),
    ("Artistic-1.0", "intent package", r"The intent of this document is to state the conditions under which a Package may be copied"),
    ("Artistic-2.0", "establishes package", r"This licen[sc]e establishes the terms under which a given free software Package may be copied"),
    ("PSF-2.0", "psf licensee", r"PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide licen[sc]e"),
    ("OpenSSL", "openssl toolkit", r"This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit"),
    ("PHP-3.01", "php includes", r"This product includes PHP(?: software)?, freely available from"),
    ("Ruby", "verbatim copies", r"You may make and give away verbatim copies of the source form of the software without restriction"),
    ("IJG", "jpeg independent", r"This software is based in part on the work of the Independent JPEG Group"),
    ("FTL", "freetype portions", r"Portions of this software are copyright [^;]{1,60}? The FreeType Project"),
    ("UPL-1.0", "condition forth", r"Subject to the condition set forth below, permission is hereby granted to any person obtaining a copy of this software, associated documentation and/or data"),
    ("Unicode-3.0", "unicode data", r"to any person obtaining a copy of (?:the Unicode )?data files and any associated documentation"),
    ("W3C", "obtaining licensee", r"By obtaining(?:, using)? and/or copying this work, you \(the licensee\) agree"),
    ("CECILL-2.1", "cecill governed", r"This software is governed by the CeCILL licen[sc]e"),
    ("EUPL-1.2", "eupl", r"Licensed under the EUPL(?:,? (?:version |v\.? ?)?1\.2)?"),
    ("MulanPSL-2.0", "mulan", r"licensed under Mulan PSL v2"),
    ("MS-PL", "governs accompanying", r"This licen[sc]e governs use of the accompanying software\. If you use the software, you accept this licen[sc]e"),
    ("Elastic-2.0", "hosted managed", r"You may not provide the software to third parties as a hosted or managed service"),
    ("SSPL-1.0", "functionality service", r"If you make the functionality of the Program or a modified version available to third parties as a service"),
    ("BUSL-1.1", "non-production", r"redistribute, and make non-production use of the Licensed Work"),
    ("MIT", "opensource.org", r"opensource\.org/licen[sc]es?/mit(?![\w-])"),
    ("BSD-3-Clause", "opensource.org", r"opensource\.org/licen[sc]es?/BSD-3-Clause"),
    ("BSD-2-Clause", "opensource.org", r"opensource\.org/licen[sc]es?/BSD-2-Clause"),
    ("ISC", "opensource.org", r"opensource\.org/licen[sc]es?/ISC"),
    ("Zlib", "opensource.org", r"opensource\.org/licen[sc]es?/Zlib"),
]

_GRANT = (r"(?:licen[sc]ed|released|distributed|available|published|provided|covered)\s+(?:to you\s+)?(?:under|by)\s+"
          r"(?:the\s+)?(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:the\s+)?")


# What may stand between two words: white space, and the signs that start comment lines.
_GAP = r"[\s*#/;%!>|\-]+"


class Rule(NamedTuple):
    """A signature: lower ``priority`` wins where detections overlap."""

    priority: int
    label: str
    keyword: str
    pattern: str
    confidence: float


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    confidence: float


def _spaced(pattern: str) -> str:
    """``pattern`` with its blanks matching what may stand between words; one in
    brackets, or followed by a question mark, matches one white space."""
    return re.sub(r" (?![^\[]*\]|\?)", lambda _: _GAP, pattern).replace(" ", r"\s")


def signature_rules() -> list[Rule]:
    """All rules, in order of priority."""
    rules = [(1, name, keyword, _spaced(wording), 0.95) for name, keyword, wording in WORDINGS]
    for name, keyword, pattern in LICENSES:
        rules += [
            (0, name, "spdx", rf"SPDX-License-Identifier:\s*{re.escape(name)}(?:-only|-or-later)?(?![\w.-])", 1.0),
            (2, name, keyword, rf"{_GRANT}{_spaced(pattern)}(?!\w)", 0.9),
            (3, name, keyword, rf"(?<!\w){_spaced(pattern)}(?!\w)", 0.6),
        ]
    rules.sort(key=lambda rule: rule[0])
    return [Rule(k, name.lower(), keyword, pattern, sure) for k, (_, name, keyword, pattern, sure) in enumerate(rules)]


class LicenseScanner:
    """Applies the rules to one text at a time; built once per task."""

    def __init__(self):
        self.by_keyword: dict[bytes, list[tuple[Rule, re.Pattern]]] = {}
        for rule in signature_rules():
            self.by_keyword.setdefault(rule.keyword.encode(), []).append((rule, re.compile(rule.pattern, re.IGNORECASE)))

    def __call__(self, text: str, lower: bytes) -> list[Detection]:
        """Detections in ``text``, which in lower case is ``lower``, by position."""
        found = [
            (rule.priority, m.start(), m.end(), rule)
            for keyword, rules in self.by_keyword.items() if all(word in lower for word in keyword.split())
            for rule, pattern in rules
            for m in pattern.finditer(text)
        ]
        kept: list[Detection] = []
        for _, start, end, rule in sorted(found, key=lambda f: f[:3]):
            if not any(k.start <= start and end <= k.end for k in kept):
                kept.append(Detection(start, end, rule.label, rule.confidence))
        return sorted(kept)


def _phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Word positions at which each phrase's words stand consecutively."""
    line, places = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        sought, at, word, counted = b" %b " % phrase.encode(), -1, 0, 0
        while (at := line.find(sought, at + 1)) >= 0:
            word += line.count(b" ", counted, at)
            counted = at
            places.append((word, label))
    return places


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License statements of every whole text.

    Returns ``key``; ``n_words``; the ``phrases`` found: ``n_base`` places,
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any) and ``base_labels``; ``labels``, which adds those of the
    signature rules; ``score``, the surest detection's confidence (0 without
    any); and ``detections`` (character spans). A null or empty text has no
    words and no labels; each row gives one row, repeated ones too.
    """
    letters = bytes(range(256)).lower()
    letters = bytes(0x20 if b in PUNCTUATED else letters[b] for b in range(256))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detect, longest = LicenseScanner(), {max(p.split(), key=len).encode() for p in phrases}
        for batch in blocks(batches, "text"):
            rows = []
            for t in batch.column("text").to_pylist():
                raw = (t or "").encode()
                words, lower = raw.translate(letters).split(), raw.lower()
                places = _phrase_places(words, phrases) if any(w in lower for w in longest) else []
                found = detect(t or "", lower)
                base = {label for _, label in places}
                rows.append({
                    "n_words": len(words), "n_base": len(places),
                    "first_word": min(places)[0] if places else None, "last_word": max(places)[0] if places else None,
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {d.label for d in found})),
                    "score": max([0.5] * bool(places) + [d.confidence for d in found], default=0.0),
                    "detections": [d._asdict() for d in found],
                })
            out = pa.Table.from_pylist(rows, _FOUND).to_batches()
            yield from (pa.record_batch([batch.column("key"), *b.columns], ["key", *_FOUND.names]) for b in out)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, {_COLUMNS}").withColumnRenamed("key", key)


_COLUMNS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
            "score double, detections array<struct<start: long, end: long, label: string, confidence: double>>")
_FOUND = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("detections", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())]))),
])
