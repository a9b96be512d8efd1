"""Distributed synthetic data: people, dated prose and skewed keys.

Every field is derived from the row id and a seed with hash arithmetic, so
rows are generated on the executors (``spark.range``), the result does not
depend on the number of partitions, and a rerun with the same seed gives the
same rows.  The word lists are invented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Invented Russian name parts, cities and hobbies for generated people.
MALE_SURNAMES = ["Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров", "Соколов", "Орлов",
                 "Лебедев", "Козлов", "Новиков", "Морозов"]
MALE_NAMES = ["Александр", "Дмитрий", "Максим", "Сергей", "Андрей", "Алексей", "Иван", "Петр", "Глеб",
              "Лев", "Олег", "Юрий"]
FEMALE_SURNAMES = ["Иванова", "Смирнова", "Кузнецова", "Попова", "Васильева", "Петрова", "Соколова",
                   "Орлова", "Лебедева", "Козлова", "Новикова", "Морозова"]
FEMALE_NAMES = ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Дарья", "Зоя",
                "Нина", "Вера", "Юлия"]
PATRONYMIC_ROOTS = ["Александров", "Дмитриев", "Сергеев", "Андреев", "Алексеев", "Иванов", "Петров",
                    "Ильич", "Львов", "Олегов", "Юрьев", "Игорев"]
CITIES = ["Новоозёрск", "Красноярск", "Белоречье", "Верхнелесье", "Старомостье", "Светлополье",
          "Зеленогорск", "Североборск", "Камнедольск", "Усть-ключи"]
HOBBIES = ["шахматы", "театр", "керамика", "гитара", "вязание", "бег", "каллиграфия", "рыбалка",
           "фотография", "настольные игры"]
# Invented prose vocabulary for generated paragraphs.
PROSE_WORDS = ["река", "арка", "день", "ветер", "окно", "книга", "город", "дорога", "камень", "лето",
               "осень", "утро", "письмо", "карта", "голос", "свет", "дом", "сад", "путь", "небо",
               "вода", "рыбак", "апрель", "подъезд", "объезд", "съёмка", "тетрадь", "мальчик", "café",
               "façade", "и", "в", "на", "не", "очень", "всегда", "потом", "здесь", "когда", "также"]


def _pick(words: list[str], h: Column) -> Column:
    """One word of the list chosen by a hash column."""
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(h, F.lit(len(words))) + 1).cast("int"))


def _h(seed: int, salt: int, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def generate_people(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` people: full name (surname, given name, patronymic), age, city, hobby, ``+7`` phone."""
    ids = spark.range(n)
    i = F.col("id")
    female = F.pmod(_h(seed, 1, i), F.lit(2)) == 1
    surname = F.when(female, _pick(FEMALE_SURNAMES, _h(seed, 2, i))).otherwise(_pick(MALE_SURNAMES, _h(seed, 2, i)))
    given = F.when(female, _pick(FEMALE_NAMES, _h(seed, 3, i))).otherwise(_pick(MALE_NAMES, _h(seed, 3, i)))
    root = _pick(PATRONYMIC_ROOTS, _h(seed, 4, i))
    patronymic = F.when(root.endswith("ич"), root).otherwise(
        F.concat(root, F.when(female, F.lit("на")).otherwise(F.lit("ич"))))
    phone = F.concat(F.lit("+7"), F.lpad(F.pmod(_h(seed, 7, i), F.lit(10_000_000_000)).cast("string"), 10, "0"))
    return ids.select(
        F.concat_ws(" ", surname, given, patronymic).alias("full_name"),
        (F.pmod(_h(seed, 5, i), F.lit(82)) + 18).cast("int").alias("age"),
        _pick(CITIES, _h(seed, 6, i)).alias("city"),
        _pick(HOBBIES, _h(seed, 8, i)).alias("hobby"),
        phone.alias("phone"))


def generate_text(spark: SparkSession, n: int, seed: int = 0, max_words: int = 60) -> DataFrame:
    """``n`` paragraphs, each a date, a space and 1 to ``max_words`` words of prose."""
    ids = spark.range(n)
    i = F.col("id")
    words = F.pmod(_h(seed, 11, i), F.lit(max_words)) + 1
    day = F.date_add(F.lit("2020-01-01").cast("date"), F.pmod(_h(seed, 12, i), F.lit(2000)).cast("int"))
    prose = F.transform(F.sequence(F.lit(1), words.cast("int")),
                        lambda k: _pick(PROSE_WORDS, F.xxhash64(F.lit(seed), F.lit(13), i, k)))
    return ids.select(i.alias("line_id"),
                      F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.array_join(prose, " "))
                      .alias("value"))


def generate_skewed(spark: SparkSession, n: int, hot_share: float = 0.5) -> DataFrame:
    """``n`` rows of ``key, value``: the first ``hot_share`` of ids share key ``hot``, the rest are unique."""
    ids = spark.range(n)
    hot = F.col("id") < F.lit(int(n * hot_share))
    key = F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string")))
    return ids.select(key.alias("key"), F.lit(1).alias("value"))
