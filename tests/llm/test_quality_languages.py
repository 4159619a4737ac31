"""The quality scorer judges what its labellers know and leaves other languages and source code alone. All texts are
made up for the tests."""

import random

from ledgerlake.llm import weak_quality

ITALIAN = """Ieri mattina siamo andati al mercato vicino alla stazione per comprare frutta fresca e un po' di pane. Mia sorella
voleva anche dei fiori, ma il negozio era ancora chiuso, quindi abbiamo aspettato seduti su una panchina davanti alla
chiesa. Quando finalmente hanno aperto, la signora ci ha raccontato che suo figlio si era appena trasferito in una città
del nord, dove lavora come ingegnere. Abbiamo scelto dei tulipani gialli e siamo tornati a casa a piedi, parlando del viaggio."""
RUSSIAN = """Вчера вечером мы долго гуляли по набережной и говорили о том, как изменился город за последние годы. Раньше здесь
стояли старые склады, а теперь открылись небольшие кафе и книжные магазины. Мой друг вспомнил, как в детстве они с братом
ловили рыбу прямо под мостом. Потом начался дождь, и мы спрятались в библиотеке, где нашли интересную выставку о реке и
людях, которые жили на её берегах много лет назад."""
POLISH = """W sobotę rano pojechaliśmy rowerami nad jezioro, chociaż prognoza pogody nie była najlepsza. Po drodze zatrzymaliśmy
się w małej piekarni, gdzie kupiliśmy jeszcze ciepłe bułki i drożdżówkę z serem. Nad wodą prawie nikogo nie było, więc dzieci
mogły spokojnie bawić się przy brzegu, a my czytaliśmy książki w cieniu drzew. Wieczorem wróciliśmy zmęczeni, ale wszyscy
zgodzili się, że warto było wstać tak wcześnie."""
SOURCE_CODE = '''
import json


def read_orders(path, currency="EUR"):
    """Orders of one currency, newest first."""
    with open(path) as file:
        orders = [json.loads(line) for line in file if line.strip()]
    chosen = [order for order in orders if order["currency"] == currency]
    return sorted(chosen, key=lambda order: order["created_at"], reverse=True)


def total_by_customer(orders):
    totals = {}
    for order in orders:
        customer = order["customer_id"]
        totals[customer] = totals.get(customer, 0) + order["amount"]
    return totals


if __name__ == "__main__":
    for customer, total in total_by_customer(read_orders("orders.json")).items():
        print(customer, round(total, 2))
'''


def corpus():
    rng = random.Random(2)
    syllables = ["ther", "an", "ed", "ion", "re", "con", "mul", "ta", "ver", "ish"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(2, 5)))
    running = lambda n: " ".join(word() if k % 3 else rng.choice(["the", "of", "and", "to", "is"]) for k in range(n)).capitalize() + "."
    good = [" ".join(running(12) for _ in range(8)) for _ in range(400)]
    tables = [" | ".join(word() for _ in range(80)) for _ in range(30)]
    banners = [running(8) + " " + "!! ".join(running(1).upper() for _ in range(60)) for _ in range(30)]
    stuck = [running(8) + " " + " ".join([word()] * 60) for _ in range(30)]
    return good, tables + banners + stuck


def test_unknown_languages_and_code_stay_while_junk_goes(spark):
    good, junk = corpus()
    df = spark.createDataFrame([(t, "good") for t in good] + [(t, "junk") for t in junk], "text string, kind string")
    model = weak_quality.train(df)
    others = spark.createDataFrame([(t, "other") for t in (ITALIAN, RUSSIAN, POLISH, SOURCE_CODE)], df.schema)
    rows = weak_quality.score(df.union(others), model).collect()
    assert [r.text[:60] for r in rows if (r.quality >= 0.3) != (r.kind != "junk")] == []
