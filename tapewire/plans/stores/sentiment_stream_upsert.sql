SELECT headline, sentiment FROM streamed_store
