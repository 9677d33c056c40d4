"""Models trained on stored runs, and the recommendations derived from them."""
