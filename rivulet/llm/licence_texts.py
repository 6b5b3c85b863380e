"""Public licence notices by family, and ordinary sentences that use the same words."""

_PHRASES = ["{}", "License: {}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.",
            "Distributed under {}", "Published under {}", "This work is licensed under a {}.",
            "This program is available under the terms of the {}.", "SPDX-License-Identifier: {}"]
_NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache-2.0", "Apache License 2.0", "Apache 2 license"],
    "mit": ["MIT License", "Expat license"],
    "bsd": ["BSD 3-Clause License", "BSD-2-Clause", "BSD license", "New BSD License"],
    "gpl": ["GNU General Public License, version 3", "GPLv3", "GPLv2", "GPL-3.0-or-later", "GNU GPL", "GPL", "LGPL",
            "GNU Lesser General Public License", "GNU Affero General Public License", "AGPLv3", "LGPL-2.1"],
    "mpl": ["Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0"],
    "creative commons": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC-BY-ND-3.0", "CC BY-NC-SA 3.0",
                         "Creative Commons Attribution 4.0 International License",
                         "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
}
_AS_IS = ("ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
          "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
          "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON "
          "ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
          "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_PARAGRAPHS = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE "
        "file distributed with this work for additional information regarding copyright ownership."],
    "mit": [
        "License: MIT", "Licensed under MIT.", "SPDX-License-Identifier: MIT", "MIT licensed",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
        "IN THE SOFTWARE."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE "
        + _AS_IS],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
        "details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>."],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "creative commons": [
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License. "
        "To view a copy of this license, visit http://creativecommons.org/licenses/by-nc-sa/4.0/ or send a letter to "
        "Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."],
    "proprietary": [
        "All rights reserved.", "Copyright. All rights reserved.", "Copyright (c) 2020 The Company. All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without the "
        "prior written permission of the publisher.", "Proprietary and confidential. Unauthorized copying is prohibited."],
    "public domain": [
        "This work is released into the public domain.", "Public domain.", "CC0 1.0 Universal", "CC0-1.0", "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
}
NOTICES = {family: [p.format(n) for n in _NAMES.get(family, []) for p in _PHRASES] + paragraphs
           for family, paragraphs in _PARAGRAPHS.items()}

ORDINARY = """She renewed her driving license last week. | He reserved a table under the name of his friend.
They asked for permission to enter. | No permission was given to visit the garden. | The warranty of the car had expired.
The domain of the function is the real line. | The redistribution of land took years. | A copyright case went to court.
The licence fee was raised again. | The licensed guide showed us the work. | He lost his license in town.
All seats are reserved for this version of the play. | The Apache helicopter landed near the village.
The Apache people lived in the south. | She studied physics at MIT for four years. | A gnu is a large antelope of Africa.
The general public was not allowed to see it. | A public meeting was held under the bridge. | Mozilla released a new browser.
The software was released in May and is available in source form. | We use this program to copy files from one disk to another.
You can obtain a copy of the book at the library. | The terms of the contract were published in the paper.
The commons voted on the law after a long debate. | Creative people work at night. | The attribution of the painting is not certain.
In no event did the river reach the houses. | The following conditions must be met before the work can start.
The company sold its goods and services for a profit. | It was distributed to any person who came, free of charge.
The rights of workers and the use of data were discussed. | The author of the file wrote the documentation without help.
Version 2.0 of the report has 4 parts and 3 tables. | Either you come with us or you stay at home, but see the doctor first.
This is the first part of a long story about the sea and the wind. | If it is not too late, we will be there by the end of the day.
The international airport was closed because of snow. | A person who is liable for damages has to pay for the loss.
For more details see the next chapter. | The name of the holder is on the card. | Source code is text that people write.
The purpose of this section is to show how the model works. | To view the list, visit the office in the main street.
Send a letter to the address above. | You should have received the money by now. | Click here to read more and share it with your friends.
The binary star was found by means of a new telescope. | Their claim was provided with no limitation or restriction.
The public library is open to all. | Any later change must be in writing. | The notice on the door was written by hand.
The product was sold as is, at half the price. | Confidential letters were found in the house. | The law applies to every kind of trade.
You may not smoke here. | Subject to the weather, the game will be played on Sunday. | 3 of 4 doctors agree on this.
Er kam mit dem Zug und ging mit ihr in die Stadt. | Mit der Zeit wird es besser. | Das Haus ist alt, und die Tür ist mit Holz verkleidet.
Sie sprach mit den Kindern im Garten. | Wir fahren mit einem Boot auf die Insel. | Was ist mit dir? | Ich bin mit allem zufrieden.
Il est parti avec les enfants de la ville. | La licence de chasse est valable un an. | On ne sait pas si elle est dans la maison.
La casa de la calle es de un amigo. | No se permite el paso a las personas en el parque. | El software es caro, y los datos son de todos.
The man and the woman went to the market with a basket of apples. | It is in the house, on the table or under it.
That was as good as any of the others, and all of them were from here. | He and I will do this for you if you are not there.
By the time we got to the top, it had begun to rain. | To be or not to be is the question in the play. | And or for any, all to the of in by is with as.""".replace("\n", " | ").split(" | ")
