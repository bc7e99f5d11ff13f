"""Table sets the tests run on."""

SCALES = ["sf0.001", "sf0.01"]
ODD = "odd"
