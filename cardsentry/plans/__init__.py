"""Plans that combine sources and operators into screening jobs."""
