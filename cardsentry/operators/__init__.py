"""DataFrame-to-DataFrame operators of the screen."""
