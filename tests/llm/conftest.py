from hypothesis import settings

# Disable deadlines: the first example includes the time to load Arrow's kernels, unrelated to the code under test.
settings.register_profile("corpus", deadline=None, database=None)
settings.load_profile("corpus")
