"""Wording of common licences, as templates for :mod:`klinika.llm.licenses`."""

#: Label, and the wording that grants the licence or refers to it.
NOTICES = [
    ("mit", "under the <<beginOptional>>terms of the<<endOptional>> MIT <<beginOptional>>open source<<endOptional>> license"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache-2", "under the <<beginOptional>>terms of the<<endOptional>> Apache <<beginOptional>>Software<<endOptional>> License, Version 2.0"),
    ("apache-2", "Apache License 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl-2", "under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License <<beginOptional>>as published by the Free Software Foundation;<<endOptional>> <<beginOptional>>either<<endOptional>> version 2"),
    ("gpl-2", 'SPDX-License-Identifier: GPL-2.0<<var;name="range";original="";match="|only|or-later">>'),
    ("gpl-3", "under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License <<beginOptional>>as published by the Free Software Foundation,<<endOptional>> <<beginOptional>>either<<endOptional>> version 3"),
    ("gpl-3", 'SPDX-License-Identifier: GPL-3.0<<var;name="range";original="";match="|only|or-later">>'),
    ("mpl-2", "subject to the terms of the Mozilla Public License, <<beginOptional>>v.<<endOptional>> <<beginOptional>>version<<endOptional>> 2.0"),
    ("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
    ("cc-by", 'under a Creative Commons Attribution <<var;name="version";original="4.0";match="|2.0|2.5|3.0|4.0">> <<beginOptional>>International<<endOptional>> License'),
    ("cc-by", 'CC BY <<var;name="version";original="4.0";match="2.0|2.5|3.0|4.0">>'),
    ("cc-by-sa", 'under a Creative Commons Attribution-ShareAlike <<var;name="version";original="4.0";match="|2.0|2.5|3.0|4.0">> <<beginOptional>>International<<endOptional>> License'),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nc", 'under a Creative Commons Attribution-NonCommercial <<var;name="version";original="4.0";match="|2.0|2.5|3.0|4.0">> <<beginOptional>>International<<endOptional>> License'),
]

#: Label, and the licence's own text.
TEXTS = [
    (
        "mit",
        """
<<beginOptional>>The MIT License (MIT)<<endOptional>>
<<beginOptional>>Copyright <<var;name="copyright";original="(c) year holder";match=".+">><<endOptional>>
Permission is hereby granted, free of charge, to any person obtaining a copy of
<<var;name="software";original="this software and associated documentation files";match=".+">> (the "Software"), to
deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so, subject to the following conditions:

The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name="holders";original="THE AUTHORS OR COPYRIGHT HOLDERS";match=".+">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    ),
    (
        "isc",
        """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";original="THE AUTHOR";match=".+">> DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
""",
    ),
    (
        "bsd",
        """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

<<var;name="bullet";original="1.";match="|1">> Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.

<<var;name="bullet";original="2.";match="|2">> Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.

<<beginOptional>><<var;name="bullet";original="3.";match="|3">> Neither the name of
<<var;name="holder";original="the copyright holder";match=".+">> nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.<<endOptional>>

THIS SOFTWARE IS PROVIDED BY <<var;name="holder";original="THE COPYRIGHT HOLDERS AND CONTRIBUTORS";match=".+">> "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
""",
    ),
    (
        "apache-2",
        """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use
<<var;name="file";original="this file";match=".+">> except in compliance with the License. You may obtain a copy of the
License at <<var;name="scheme";original="http";match="|http|https">> <<beginOptional>>www<<endOptional>> apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    ),
]
