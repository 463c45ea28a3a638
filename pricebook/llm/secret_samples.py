"""Made samples of secrets and of ordinary identifiers, the same on every call.

Secrets are drawn evenly from the alphabets in which keys are usually written.
Identifiers are words joined as in code, paths and file names, with numbers,
dates and abbreviations among them.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

LETTERS, DIGITS = string.ascii_letters, string.digits
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + DIGITS,
    string.ascii_uppercase + DIGITS,
    LETTERS,
    LETTERS + DIGITS,
    LETTERS + DIGITS + "+/",
    LETTERS + DIGITS + "-_",
)
PER_KIND = 1000

WORDS = """
about accept access account action active adapter address after agent align allow amount analysis annual answer append
apply archive argument array article assert asset async attach attribute author available average backup balance base
batch before begin between binary block board body boolean bottom bound branch bridge browser buffer build bundle button
cache calculate calendar call cancel capture card category center chain change channel character chart check child choice
class clean clear client clock close cluster code collect color column command comment commit common company compare
component compute concat condition config connect constant contact container content context control convert cookie copy
core count country course create current custom daily data database date debug decode default define delete deploy depth
describe design detail device dialog different direct disable discount dispatch display distance document domain double
download draft drive driver dynamic edge edit element email enable encode engine enter entity entry environment equal error
event every example exception execute exist expand expect export express extend external extract factory false family
feature field figure file filter final find finish first flag float flow folder font force format forward frame free
frequency from front function future gateway general generate global graph great green grid group growth guide handler
hash header health height hello helper hidden high history home host house hour http icon image import include index info
initial inline input insert install instance integer interface internal interval invalid invoice item iterator java join
journal json kernel keyboard know label language large last layer layout length level library license light limit line link
list listener load local location lock logger long lookup machine main make manager manual mapping market match matrix
maximum measure media member memory menu merge message metadata method metric middle minimum mobile mode model modify
module monitor month mouse move multiple name native navigation network next node normal notebook notify number object
observer offset online open operator option order organization origin other output overview owner package page panel paper
parameter parent parse partition password patch path pattern payment people percent period permission person phone picture
pipeline place platform player plugin point policy pool position power prefix preview previous price primary print priority
private problem process product profile program project property protocol provider proxy public publish purchase python
quality quantity query question queue quick random range rating reader record redirect reference refresh region register
release remote remove render repeat replace report repository request require research reset resource response result
retry return review right role root route router rule runtime safe sample save scale scan schedule schema scope score screen
script scroll search season second section secure select sender sequence series server service session setting setup shadow
shape share sheet shift short show signal simple single site size small socket software solution sort source space special
speed stack standard start state static station status step stock storage store story stream street string structure student
style submit success suffix summary support surface switch symbol sync system table target task team template terminal test
text theme thread through ticket time title today toggle token tool total track traffic transaction transform translate tree
trigger type under unique unit university update upload usage user utility valid value variable vector version video view
virtual visible visit volume wait warning watch water weather week weight white widget width window winter with without word
work worker world wrapper write year yellow young zero zone
aber allgemein anfang arbeit auch ausgabe bedeutung beispiel bereich bericht datei deutsch eingabe einstellung entwicklung
ergebnis fehler frage gesellschaft gruppe heute hinweis jahr kunde lieferung manager mitglied nachricht nummer preis rechnung
schule seite sprache stadt suche umwelt unternehmen verbindung versicherung verwaltung vorschlag wissenschaft woche zeichen
avec beaucoup bonjour chaque client compte dans depuis erreur exemple facture fichier jour langue livraison maison monde
nombre nouveau nous page pour pouvoir quelque question recherche semaine service temps toujours travail utilisateur valeur
ahora archivo buscar cada ciudad cliente cuenta desde ejemplo empresa entre factura fecha gobierno grupo hasta historia lugar
mensaje mundo nombre nuevo pagina palabra persona porque precio pregunta proyecto servicio siempre tiempo trabajo usuario valor
""".split()
SHORT = "a an api app at aws by css csv db de do dto en es fr get gpu has html http id if in io ip is it js json jwt key " \
        "la log map max min my new no of on or os pdf put rpc run sdk set sql src ssl sum tcp tls tmp to ui up uri url usr " \
        "utf utils uuid var web www x xml y yaml zip".split()


def secrets() -> Iterator[str]:
    draw = random.Random(1)
    for alphabet in ALPHABETS:
        for _ in range(PER_KIND):
            yield "".join(draw.choices(alphabet, k=draw.randint(20, 64)))


def identifiers() -> Iterator[str]:
    draw = random.Random(2)

    def number() -> str:
        year, month, day = draw.randint(1990, 2039), draw.randint(1, 12), draw.randint(1, 28)
        return draw.choice([str(draw.randint(0, 9)), str(draw.randint(0, 99)), str(year), f"{draw.randint(0, 999):05}",
                            f"{year}{month:02}{day:02}", f"{year}-{month:02}-{day:02}", f"{year}/{month:02}/{day:02}",
                            draw.choice(["8", "16", "32", "64", "128", "256", "512", "1024"])])

    def words() -> list[str]:
        return [draw.choice(SHORT if draw.random() < 0.2 else WORDS) for _ in range(draw.randint(3, 7))]

    def camel(parts: list[str]) -> str:
        return "".join(w.upper() if w in SHORT and draw.random() < 0.4 else w.capitalize() for w in parts)

    for _ in range(PER_KIND):
        yield "".join(words())
        yield camel(words())
        parts = words()
        yield parts[0] + camel(parts[1:]) + (number() if draw.random() < 0.3 else "")
        for sign in "_-/":
            parts = words()
            for _ in range(draw.randint(0, 2)):
                parts.insert(draw.randint(1, len(parts)), number())
            yield sign.join(parts)
        yield "_".join(words()).upper()
        yield "/" + "/".join(camel(words()[:2]) if draw.random() < 0.3 else "-".join(words()[:2]) for _ in range(3))
        yield f"{'_'.join(words()[:2])}={'-'.join([*words()[:2], number()])}"
        yield "".join(w + (number()[:2] if draw.random() < 0.4 else "") for w in map(str.capitalize, words()))
    # Rules drawn with signs, placeholders, and alphabets in order.
    for sign in "-=_/+xX0":
        yield from [sign * 40] * (PER_KIND // 10)
    yield from [string.ascii_lowercase, string.ascii_uppercase, DIGITS * 2] * (PER_KIND // 10)
