"""Lowercase word lists (gazetteers)."""

# Common given names in English, German, French and Spanish text.
GIVEN_NAMES = """
    adam ahmed alice amanda amy ana andrew anna anthony antonio barbara ben betty bob brian camille
    carlos carmen carol charles chloe chris claire daniel david diego elena elizabeth emily emma
    eric fatima frank george hannah hans helen henry isabel jack james jane janet jason javier jean
    jennifer jessica joe john jose josé joseph juan julia julie jürgen karen kate kevin klaus laura
    linda lisa louis lucas lucy luis lukas maria maría marie mary matthew michael michelle miguel
    mike mohammed nancy natalia nicolas noah olivia pablo patricia paul pedro peter pierre priya
    rachel richard robert sabine sam sandra sarah sofia sophie stefan steven susan thomas tim tom
    ursula william
""".split()

# English words that often start a sentence and are rarely names.
SENTENCE_OPENERS = """
    a after all also although and as at because before both but by calculate compute determine
    did does during each every finally find first for from given he her here his how however i if
    in is it its last later let my next now of on our she since so solve suppose that the their
    then there these they this those to today tomorrow was we were what when where which while who
    whose why with yesterday you your
""".split()

# English cardinal numbers and related quantity words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()

# Units of length, mass, volume, time, speed and currency.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeters
    centimetres inch inches foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    cent cents dollar dollars euro euros yen rupee rupees
""".split()

# Identity terms. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_GROUPS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
