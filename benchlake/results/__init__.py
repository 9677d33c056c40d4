"""Analytics over stored disk benchmark runs: the effects of device settings and the best configurations."""
