"""Constants shared by the catalogue's tables, files and models."""

# An image is IMAGE_SIZE x IMAGE_SIZE greyscale values from 0 to MAX_GREY, in row-major order.
IMAGE_SIZE = 28
PIXELS_PER_IMAGE = IMAGE_SIZE * IMAGE_SIZE
MAX_GREY = 255

# Number of dimensions in an embedding.
EMBEDDING_DIM = 256

# Ids start at 0 in each split, so images use the composite key (split, image_id).
SPLITS = ("train", "test")
IMAGE_KEY = ["split", "image_id"]

# Class labels in gallery order. The model is trained on the first seven; the rest are held out.
CLASSES = (2, 3, 1, 7, 9, 6, 8, 5, 0, 4)
TRAINING_CLASSES = CLASSES[:7]

# Length of a recommendation list.
NUM_RECOMMENDATIONS = 5
