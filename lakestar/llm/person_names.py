"""Common personal names in three scripts, and the components used to generate synthetic names."""

from typing import NamedTuple

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora Господин Госпожа".split()


class NamePool(NamedTuple):
    """Names of one ``script`` and ``kind``. ``marks`` lists the suffixes that identify family names of that kind."""

    script: str
    kind: str
    names: str
    endings: str
    marks: str = ""


# Consonants and vowels used to generate syllables, per script.
SYLLABLE_LETTERS = {
    "Latin": ("bdfklmnprstv", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειου"),
}

GIVEN_NAMES = (
    NamePool(
        "Latin",
        "female_name",
        "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica "
        "Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María Monika Olivia Patricia Sabine Sarah Sophie Susan",
        "a ina ella ette",
    ),
    NamePool(
        "Latin",
        "male_name",
        "Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier John Joseph José "
        "Juan Klaus Louis Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
        "o bert ric mund",
    ),
    NamePool(
        "Cyrillic",
        "female_name",
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "на ся лия",
    ),
    NamePool(
        "Cyrillic",
        "male_name",
        "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Сергей",
        "мир слав дан",
    ),
    NamePool(
        "Greek",
        "female_name",
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        "νία λίνα ρίτη",
    ),
    NamePool(
        "Greek",
        "male_name",
        "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος",
        "νος λης ρίας",
    ),
)

# Order matters: within a script, a family name is assigned to the first pool whose ``marks`` match its suffix.
FAMILY_NAMES = (
    NamePool(
        "Latin",
        "family_name",
        "Becker Bernard Brown Davis Dubois Fischer García Jones Laurent López Martínez Miller Moreau Müller Pérez "
        "Rossi Schmidt Smith Sánchez Taylor Wagner Walker Weber Wilson",
        "son ley mann rez ton",
    ),
    NamePool(
        "Cyrillic",
        "female_family_name",
        "Волкова Иванова Козлова Кузнецова Морозова Попова Смирнова Соколова",
        "нова рева лина",
        marks="ва на ая",
    ),
    NamePool(
        "Cyrillic",
        "male_family_name",
        "Волков Иванов Козлов Кузнецов Морозов Попов Смирнов Соколов",
        "нов рев лин",
        marks="в н ий ой",
    ),
    NamePool(
        "Cyrillic",
        "family_name",
        "Бойко Бондаренко Коваленко Кравченко Ткаченко Шевченко",
        "ненко чук",
    ),
    NamePool(
        "Greek",
        "male_family_name",
        "Βλάχος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος",
        "δάκης πούλος",
        marks="ς",
    ),
    NamePool(
        "Greek",
        "female_family_name",
        "Βλάχου Καραγιάννη Μακρή Παπαδάκη Παπαδοπούλου",
        "δάκη πούλου",
    ),
)
