"""Name dictionaries for PII detection, and the components used to generate surrogate names."""

from __future__ import annotations

from typing import NamedTuple

# Common given names in the Latin, Cyrillic and Greek scripts that are not also everyday words.
FEMALE_NAMES = """
Alice Amanda Angela Anna Barbara Camille Carmen Caroline Catherine Charlotte Chiara Claudia Cristina
Deborah Elena Elizabeth Emily Emma Fatima Francesca Françoise Gabriele Giulia Hannah Helga Isabel
Isabelle Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María
Marie Mary Michelle Monika Nancy Nathalie Olivia Patricia Priya Rebecca Sabine Sandra Sarah Sofia
Sophie Susan Sylvie Ursula
Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία
""".split()

MALE_NAMES = """
Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel
David Diego Edward Francisco François George Giovanni Giuseppe Hans Henry Jacques James Javier John
José Joseph Juan Jürgen Kevin Klaus Luis Manuel Marco Matthew Michael Michel Miguel Mohammed Nicolas
Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος
""".split()

# Honorifics. Any capitalised word that follows one is treated as a name.
FEMALE_TITLES = "Mrs Ms Miss Mme Mlle Madame Frau Sra Srta Señora Госпожа Κυρία".split()
MALE_TITLES = "Mr Sir Monsieur Herr Herrn Sr Señor Господин Κύριος".split()
NEUTRAL_TITLES = "Dr Prof".split()

# Phrases that introduce a person. The capitalised words that follow one are treated as a name.
INTRODUCTIONS = (
    "my name is",
    "her name is",
    "his name is",
    "full name:",
    "signed-off-by:",
    "ich heiße",
    "mein name ist",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

# Suffixes that identify a given name, or a Slavic or Greek surname, as female.
FEMALE_NAME_ENDING = "[aаяαη]$"
FEMALE_SURNAME_ENDING = "(ova|eva|ska|[аяαάηή]|ο[υύ])$"


class NameParts(NamedTuple):
    """Component lists for one script's surrogate names: stem, any middle syllables, and ending."""

    letters: str
    given_stems: str
    surname_stems: str
    middles: str
    female_endings: str
    male_endings: str
    female_surname_endings: str
    surname_endings: str


# The last entry is also the fallback for scripts without their own entry.
NAME_PARTS = (
    NameParts(
        letters=r"\p{IsCyrillic}",
        given_stems="брони влади горо добро любо миро радо рости свято стани яро злато",
        surname_stems="берез ветр волк гром дуб журавл камн лес мороз озер сокол ясен",
        middles="ан ар ель ик ол ор уш яр",
        female_endings="слава мира лина дана",
        male_endings="слав мир бор дар",
        female_surname_endings="ова ина ская цева",
        surname_endings="ов ин ский цев",
    ),
    NameParts(
        letters=r"\p{IsGreek}",
        given_stems="αριστο ευ θεο καλλι κλεο νικο πολυ τιμο φιλο χαρι",
        surname_stems="αγγελ βλαχ γαλαν δημ ζερβ καλλ λαμπρ μαυρ πετρ σταυρ",
        middles="αν αρ ελ ικ ιν ορ ουλ ων",
        female_endings="δώρα νίκη κλεια ξένη",
        male_endings="κλής δωρος μένης φάνης",
        female_surname_endings="ίδου άκη οπούλου άτου",
        surname_endings="ίδης άκης όπουλος άτος",
    ),
    NameParts(
        letters=r"\p{L}",
        given_stems="adr albert aurel bern camil corn dom emil fab flor gust jul leon luc marc",
        surname_stems="ash bar black brook cald dun fair gar hal hart kings lang mar nor oak west",
        middles="al an ar el en er il in ol on or ul",
        female_endings="a ana ina ella etta issa",
        male_endings="o ian ius ando ino an",
        female_surname_endings="ova eva ska",
        surname_endings="berg by den field ford ley man son stein ton wick wood",
    ),
)
